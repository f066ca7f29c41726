"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no piece can span."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from riskloom.llm.batches import TokenBatch

# The symbol that represents a space in SentencePiece pieces.
SPACE_MARK = "▁"


class Vocabulary(NamedTuple):
    """The model data needed by the tokenization operators. It is small enough to be serialized with each task.

    `surfaces` and `scores` are indexed by piece id. A surface is the UTF-8 text of a piece with literal spaces, and
    is empty for special pieces. `text_ids` lists the pieces that can occur in text, and `byte_ids` maps each byte
    to its fallback piece. `joinable` is indexed by a byte pair packed into 16 bits, and indicates whether the two
    bytes can be adjacent within one piece or character.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    text_ids: np.ndarray
    byte_ids: np.ndarray
    joinable: np.ndarray

    def chunks(self, texts: pa.Array) -> TokenBatch:
        """Prefix each non-empty text with a space, as the models expect, and split it between non-joinable bytes.

        Chunks roughly correspond to words. They can be tokenized independently, and most occur repeatedly.
        """
        encoded = [
            b" " + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_ends = np.cumsum([len(text) for text in encoded])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        dict_array = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        row_indices = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(offsets, text_ends), prepend=0),
        )
        return TokenBatch(
            dict_array.indices.to_numpy(), row_indices, dict_array.dictionary
        )


def load_vocabulary(
    file_name: str = "piece_bpe_32k.model", model_dir: str | None = None
) -> Vocabulary:
    """Load a model file from the local directory `model_dir`, which defaults to the TOKENIZER_DIR environment variable.

    The model must be lossless: it must have byte fallback and apply no normalization other than a leading space.
    """
    path = os.path.join(
        os.environ["TOKENIZER_DIR"] if model_dir is None else model_dir, file_name
    )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " Ａ\tﬁ  A "
    if not all(map(model.is_byte, byte_ids)) or model.normalize(
        probe
    ) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(
            f"{path} normalises texts or has no byte fallback, so it cannot encode them without loss"
        )

    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    text_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    ]
    surfaces = [b""] * len(piece_ids)
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for piece_id in text_ids:
        surface = surfaces[piece_id] = (
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
        )
        for pair in zip(surface, surface[1:]):
            joinable[pair] = True
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    return Vocabulary(
        surfaces, scores, np.array(text_ids), np.array(byte_ids), joinable.ravel()
    )
