"""Fixtures that load the tokenizer model with this library and with the reference SentencePiece implementation."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm.vocabulary import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
