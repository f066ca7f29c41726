"""Small test corpora. All texts are synthetic, including the edge cases and deliberately corrupted ones."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.made_up import make_df

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "xa": ("ka", "to", "mi", "ren", "su", "lo", "an", "pe", "dor", "vi"),
    "xb": ("sch", "ü", "berg", "ein", "tz", "ung", "ach", "wä", "keit", "pf"),
    "xc": ("жи", "ра", "но", "ст", "ве", "ли", "ду", "ко", "мы", "ша"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  TWO",
    " lead and trail ",
    "tab\tvertical\x0bfeed\x0creturn\r\nend\n",
    "no\xa0break next\x85line file\x1cseparator wide　space",
    "ÉCOLE İstanbul ΟΔΟΣ straße Kelvin",
    "日本語のテキスト、句読点。 🙂🙃 \U0010ffff",
    "nul\x00byte � <s> </s> <unk> <0x41>",
    "a▁b ▁▁ c",
    "12 345 6.7 #*$%&|<> !!",
    "a b c a b c a b c d\na b c\na b c\n \n \n",
    " " * 37 + "deep" + " " * 21,
    "x" * 3000,
)


def prose(seed: object, words: int = 80, lang: str = "xa", line_words: int = 20) -> str:
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + line_words])
        for start in range(0, words, line_words)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build edge-case, normal and very long documents with nulls in every column, an id collision and duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed) for seed in range(12)),
        prose("long", long_text_words),
    ]
    rows = [
        (doc_id, text, (None, "xa")[doc_id % 2], (None, "web", "Web")[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[0],
        rows[20],
        rows[20],
        (21, prose("other"), "xa", "web"),
        (None, prose("anon"), None, None),
    ]


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame from row tuples or plain texts. Plain texts get their index as `doc_id`."""
    full_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "xa", "web")
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, full_rows, DOCUMENT_COLUMNS)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns whose names or types are edge cases for any operator."""
    edge_case_columns = {
        "document": lit(1),
        "doc_key": lit("mine"),
        "odd.name": create_map(lit(1), lit(2)),
    }
    return docs.withColumns({**dict.fromkeys(names, lit("mine")), **edge_case_columns})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
