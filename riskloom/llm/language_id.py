"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its frequent n-grams. All filters use the same hash functions and are
interleaved so that each slot holds one bit per language. ANDing an n-gram's slots therefore gives a bitmask of
all languages that contain it, at a cost that grows very little with the number of languages.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.llm.batches import (
    ngram_hashes,
    to_padded_code_points,
    to_struct_array,
    iter_text_slices,
    make_text_udf,
)
from riskloom.llm.documents import sanitized_text, expand_struct
from riskloom.sources.workspace import row_count, stage, staging_scope

UNDETERMINED = "und"

_NGRAM_ORDERS = range(2, 5)
_NUM_PROBES = 2
_SLICE_BYTES = 2**14
_SPACE_CODE_POINT = ord(" ")
# Caps the filters, which are shipped to every task, at 64 bytes per slot.
_MAX_LANGUAGES = 512
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class LanguageFilters(NamedTuple):
    """Bit j of `masks[i, slot]` belongs to `languages[8 * i + j]`; `false_positives` holds each filter's error rate."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray


def fit_language_filters(
    docs: DataFrame, min_frequency: float = 1e-5, slot_bits: int = 19
) -> LanguageFilters:
    """Build Bloom filters with 2 ** `slot_bits` slots from the rows of `docs` that have a `lang` and a letter.

    A filter contains the n-grams whose relative frequency in its language is at least `min_frequency`. This
    excludes noise from quotations and mislabelled rows, which in a large corpus would eventually add every n-gram,
    and caps a filter at 1 / `min_frequency` entries. Duplicate rows are counted each time they occur. If there are
    no usable rows, no language is learned.
    """

    def build_filter(profile: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        for slots in _hash_to_slots(
            profile["ngram"].to_numpy().view(np.uint64), slot_bits
        ):
            bits[slots] = True
        return profile.select(["lang", "total"])[:1].append_column(
            "bits", pa.array([np.packbits(bits).tobytes()])
        )

    labelled = docs.select(col("lang").cast("string"), sanitized_text()).where(
        "lang IS NOT NULL"
    )
    with staging_scope(docs.sparkSession):
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, ngram bigint, count bigint"
        )
        counts = stage(
            partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
        )
        totals = stage(counts.groupBy("lang").agg(F.sum("count").alias("total")))
        if row_count(totals) > _MAX_LANGUAGES:
            raise ValueError(
                f"lang has {row_count(totals)} values, but at most {_MAX_LANGUAGES} can be learned"
            )
        profiles = counts.join(broadcast(totals), "lang").where(
            col("count") >= min_frequency * col("total")
        )
        filters_df = profiles.groupBy("lang").applyInArrow(
            build_filter, "lang string, total bigint, bits binary"
        )
        filters = sorted(filters_df.collect(), key=lambda row: (-row.total, row.lang))

    masks = np.zeros((-(-len(filters) // 8), 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(filters))
    for lang_index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(
        [row.lang for row in filters], masks, fill_ratios**_NUM_PROBES
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, the language with the highest n-gram hit rate over the full text, and `score`, that rate.

    Only `text` is read. N-grams are two to four characters of the lowercased text, with each run of non-letters
    collapsed to one space. Hit rates are corrected for each filter's false positive rate, so that a more
    saturated filter has no advantage. Ties go to the language with more training text.

    Null texts, texts without a letter, and all texts if no language was learned, get `und` and a score of 0.
    All rows and other columns are preserved; existing `lang_pred` and `score` columns are replaced. No shuffle occurs.
    """
    labels = pa.array([*filters.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        hashes, row_indices = _hash_letter_ngrams(texts)
        n_ngrams = np.bincount(row_indices, minlength=len(texts))
        hit_rates = (
            _count_filter_hits(filters, hashes, row_indices, len(texts))
            / np.maximum(n_ngrams, 1)[:, None]
        )
        adjusted_rates = (hit_rates - filters.false_positives) / np.maximum(
            1 - filters.false_positives, 1e-9
        )
        # The last column is for `und`, which is selected only if the text has no n-grams or no language was learned.
        adjusted_rates = np.column_stack(
            [adjusted_rates, np.where(n_ngrams > 0, -np.inf, np.inf)]
        )
        best_indices = adjusted_rates.argmax(axis=1)
        scores = np.where(
            best_indices < len(filters.languages),
            adjusted_rates.max(axis=1).clip(0, 1),
            0.0,
        )
        return to_struct_array(lang_pred=labels.take(best_indices), score=scores)

    return expand_struct(
        docs,
        make_text_udf(predict_batch, "lang_pred string, score double", _SLICE_BYTES)(
            sanitized_text()
        ),
    )


def _count_filter_hits(
    filters: LanguageFilters, hashes: np.ndarray, row_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count, for each text and language, how many of the text's n-grams match that language's filter."""
    first_probe, *other_probes = _hash_to_slots(
        hashes, filters.masks.shape[1].bit_length() - 1
    )
    hits = np.zeros((n_texts, 8 * len(filters.masks)))
    for i, packed_filters in enumerate(filters.masks):
        masks = packed_filters[first_probe]
        for slots in other_probes:
            masks &= packed_filters[slots]
        mask_counts = np.bincount(
            row_indices * 256 + masks, minlength=n_texts * 256
        ).reshape(n_texts, 256)
        hits[:, 8 * i : 8 * i + 8] = mask_counts @ _BYTE_TO_BITS
    return hits[:, : len(filters.languages)]


def _hash_to_slots(hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    shifted = (hashes << np.uint64(probe * slot_bits) for probe in range(_NUM_PROBES))
    return [(bits >> np.uint64(64 - slot_bits)).view(np.int64) for bits in shifted]


def _hash_letter_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and row index. A text without letters collapses to one space and has no n-grams."""
    code_points, row_indices = to_padded_code_points(texts)
    normalization_table = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(normalization_table).tolist():
        normalization_table[code_point] = (
            ord(chr(code_point).lower()[0])
            if chr(code_point).isalpha()
            else _SPACE_CODE_POINT
        )
    code_points = normalization_table[code_points]
    keep_mask = code_points != _SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1] | (row_indices[1:] != row_indices[:-1])
    keep_mask[0] = True
    code_points, row_indices = code_points[keep_mask], row_indices[keep_mask]
    hashes, end_masks = zip(*ngram_hashes(code_points, row_indices, _NGRAM_ORDERS))
    return np.concatenate(hashes), np.concatenate(
        [row_indices[mask] for mask in end_masks]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            slice_counts = [
                np.unique(_hash_letter_ngrams(texts[row_slice])[0], return_counts=True)
                for row_slice in iter_text_slices(texts)
            ]
            ngrams, counts = map(np.concatenate, zip(*slice_counts))
            ngram_ids, unique_ngrams = pd.factorize(ngrams.view(np.int64))
            totals = np.bincount(ngram_ids, counts).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_ngrams)),
                    "ngram": unique_ngrams,
                    "count": totals,
                }
            )
