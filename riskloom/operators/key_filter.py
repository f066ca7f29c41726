"""A size-bounded Bloom filter over a table's join keys, built from native Spark functions.

Intended for tables too large to broadcast: rows that cannot match are identified at scan time and skip the
shuffle. The filter is blocked: all bits of a key lie in one 64-bit word, so a membership test is a single lookup.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    expr,
    sort_array,
    struct,
)

from riskloom.functions.values import quoted
from riskloom.sources.workspace import row_count, stage

_KEYS_PER_WORD = 4
_WORDS_PER_PAGE = 256
# Caps the filter at 32 MiB. Beyond 16 million keys, the false positive rate rises instead of the size.
_MAX_PAGES = 2**14
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `n_words` words stored in `pages`. `key_hash` is the SQL expression that hashes a row's key."""

    pages: DataFrame
    n_words: int
    key_hash: str

    def possible_matches(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus any false positives."""
        return df.join(broadcast(self.pages), self._has_all_bits(), "semi")

    def certain_misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the table: the complement of `possible_matches`."""
        return df.join(broadcast(self.pages), self._has_all_bits(), "anti")

    def _has_all_bits(self) -> Column:
        word_index, mask = _word_and_mask_sql(self.key_hash, self.n_words)
        stored_word = f"get(_words, int({word_index} % {_WORDS_PER_PAGE}))"
        return expr(
            f"_page = {word_index} DIV {_WORDS_PER_PAGE} AND ({mask} & ~{stored_word}) = 0"
        )


def build_bloom_filter(
    table: DataFrame, keys: Sequence[str], max_pages: int = _MAX_PAGES
) -> BloomFilter:
    """Build a Bloom filter over a staged table's keys. Rows tested against it must have the same key types."""
    n_words = _WORDS_PER_PAGE * min(
        math.ceil((row_count(table) + 1) / _KEYS_PER_WORD / _WORDS_PER_PAGE), max_pages
    )
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    zero_words = table.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    masks = zero_words.union(table.selectExpr(*_word_and_mask_sql(key_hash, n_words)))
    words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"].alias(
        "_words"
    )
    pages = words.groupBy(expr(f"word DIV {_WORDS_PER_PAGE} AS _page")).agg(
        sorted_words
    )
    return BloomFilter(stage(pages), n_words, key_hash)


def _word_and_mask_sql(key_hash: str, n_words: int) -> tuple[str, str]:
    """Return SQL for a key's word index (from the high bits of its hash) and bit mask (from the low bits)."""
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    ]
    return (
        f"(shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {n_words})",
        f"({' | '.join(bit_exprs)})",
    )
