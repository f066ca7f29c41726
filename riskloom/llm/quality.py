"""Score document quality with two heuristics and a calibrated logistic regression on hashed word/character n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.batches import (
    TokenBatch,
    to_list_array,
    ngram_hashes,
    to_padded_code_points,
    dictionary_encode_tokens,
    split_words,
    to_struct_array,
    iter_text_slices,
    make_text_udf,
)
from riskloom.llm.documents import sanitized_text, expand_struct
from riskloom.sources.workspace import stage, staging_scope

_WORD_ORDERS = range(1, 3)
_CHARACTER_ORDERS = range(2, 4)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
# One fold is held out from training for calibration.
_NUM_FOLDS = 5
# Use few tasks: the sample size is bounded, and each task sends a full gradient on every optimizer iteration.
_TRAINING_TASKS = 6
_NEWTON_STEPS = 25
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, quality double"


class QualityModel(NamedTuple):
    """A linear model for the calibrated log-odds of good quality. The length of `weights` must be a power of 2."""

    weights: np.ndarray
    bias: float

    def log_odds(
        self, words: TokenBatch, code_points: np.ndarray, point_rows: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds for each text in a batch, given its words and padded code points."""
        rows, features, values = _extract_features(
            words, code_points, point_rows, len(self.weights).bit_length() - 1
        )
        return np.bincount(rows, self.weights[features] * values) + self.bias


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    hash_bits: int = 17,
    regularization: float = 1e-4,
    seed: int = 0,
) -> QualityModel:
    """Train the model on documents whose `quality` in `labels` is 0 (bad) or 1 (good).

    At most `max_rows` labeled documents are sampled by a hash of `seed` and `doc_id`. The regression is fitted on
    80% of them. The rest are held out for Platt scaling (Platt, 1999), which is folded into the weights.

    Other labels and null ids are ignored. A document with conflicting labels is treated as bad, and for duplicate
    ids the lexicographically smallest text is used. If the training split lacks either class, the model predicts
    0.5 for every text. Calibration is skipped if the holdout split lacks a class or it would reverse the ranking.
    """
    spark = docs.sparkSession
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
    )
    shuffled_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).orderBy(xxhash64(lit(seed), "doc_id"))
    texts = docs.select("doc_id", "text").join(
        broadcast(shuffled_labels.limit(max_rows)), "doc_id"
    )
    sample = texts.groupBy("doc_id", "label").agg(F.min(sanitized_text()).alias("text"))
    # Split by text hash so duplicates cannot leak into the holdout set and make the calibration overconfident.
    sample = sample.select(
        "label", (pmod(xxhash64("text"), _NUM_FOLDS) == 0).alias("held_out"), "text"
    )

    with staging_scope(spark):
        sample = stage(sample)
        if sample.where("NOT held_out").select("label").distinct().count() < 2:
            return QualityModel(np.zeros(2**hash_bits, np.float32), 0.0)
        train_df = sample.where("NOT held_out").repartition(_TRAINING_TASKS)
        estimator = LogisticRegression(
            regParam=regularization, standardization=False, maxIter=30, tol=1e-3
        )
        lr_model = estimator.fit(_with_feature_vectors(train_df, hash_bits))
        uncalibrated = QualityModel(
            lr_model.coefficients.toArray().astype(np.float32), lr_model.intercept
        )

        def predict_margins(texts: pa.Array) -> pa.Array:
            return pa.array(
                uncalibrated.log_odds(split_words(texts), *to_padded_code_points(texts))
            )

        holdout = (
            sample.where("held_out")
            .select(make_text_udf(predict_margins, "double")(col("text")), "label")
            .toArrow()
        )
    slope, intercept = _fit_platt_scaling(
        *(values.to_numpy() for values in holdout.columns)
    )
    return QualityModel(
        slope * uncalibrated.weights, slope * uncalibrated.bias + intercept
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add quality metrics computed over each full text, the model's score, and filter flags.

    - `n_words`: number of words delimited by ASCII whitespace; `word_chars`: total code points in those words.
    - `n_symbols`: number of occurrences of the characters # * $ % & | < >.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by trigrams that occur more than once in the text.
    - `quality`: predicted probability that the text is good.
    - `base_failed`: true if there are fewer than `min_words` words, or more than `max_repeat_percent` are repeated.
    - `kept`: true if `base_failed` is false and `quality` is at least `min_quality`.

    A null text is treated as empty: all metrics are 0, so it fails the word count check. All rows and other
    columns are preserved; existing columns with the output names are overwritten. Identical texts get identical
    scores. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        characters = to_padded_code_points(texts)
        quality = _sigmoid(model.log_odds(words, *characters))
        return to_struct_array(
            **_compute_text_metrics(texts, words, *characters), quality=quality
        )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = expand_struct(
        docs, make_text_udf(score_batch, _METRICS_SCHEMA)(sanitized_text())
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("quality") >= min_quality),
        }
    )


def _compute_text_metrics(
    texts: pa.Array, words: TokenBatch, code_points: np.ndarray, point_rows: np.ndarray
) -> dict[str, np.ndarray]:
    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    lines = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    return {
        "n_words": count_per_text(words.rows),
        "word_chars": count_per_text(
            words.rows, pc.utf8_length(words.distinct).to_numpy()[words.ids]
        ),
        "n_symbols": count_per_text(
            point_rows[np.isin(code_points, _SYMBOLS, kind="sort")]
        ),
        "n_dup_lines": count_per_text(
            lines.rows[
                pd.Index(lines.rows * len(lines.distinct) + lines.ids).duplicated()
            ]
        ),
        "n_repeat_words": count_per_text(words.rows[_mark_repeated_windows(words)]),
    }


def _mark_repeated_windows(words: TokenBatch, window_size: int = 3) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. N-gram ids are factorized word by word to avoid collisions."""
    starts = np.flatnonzero(
        words.rows[: 1 - window_size] == words.rows[window_size - 1 :]
    )
    ngram_ids = words.rows[starts]
    for offset in range(window_size):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.distinct) + words.ids[starts + offset]
        )[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.ids), bool)
    mask[starts[:, None] + np.arange(window_size)] = True
    return mask


def _extract_features(
    words: TokenBatch, code_points: np.ndarray, point_rows: np.ndarray, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero features in sorted COO format: row indices, feature indices and values.

    Each value is the square root of the fraction of the text's n-grams that hash to that feature index, so
    vectors have unit L2 norm regardless of text length.
    """
    dtype = (
        np.uint32 if int(point_rows[-1]).bit_length() + hash_bits <= 32 else np.uint64
    )
    sequences = (
        (words.hashes(), words.rows, _WORD_ORDERS),
        (code_points, point_rows, _CHARACTER_ORDERS),
    )
    packed_keys = [
        rows[ends].astype(dtype) << dtype(hash_bits)
        | (hashes >> np.uint64(64 - hash_bits)).astype(dtype)
        for symbols, rows, orders in sequences
        for hashes, ends in ngram_hashes(symbols, rows, orders)
    ]
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    rows = (unique_keys >> dtype(hash_bits)).astype(np.int64)
    features = unique_keys & dtype(2**hash_bits - 1)
    return (
        rows,
        features.astype(np.int32),
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
    )


def _with_feature_vectors(df: DataFrame, hash_bits: int) -> DataFrame:
    """Replace `text` with a `features` column of Spark ML sparse vectors."""
    schema = StructType(list(df.drop("text").schema)).add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                texts = batch["text"][row_slice]
                rows, features, values = _extract_features(
                    split_words(texts), *to_padded_code_points(texts), hash_bits
                )
                vectors = to_struct_array(
                    type=np.zeros(len(texts), np.int8),
                    size=np.full(len(texts), 2**hash_bits, np.int32),
                    indices=to_list_array(features, rows, len(texts)),
                    values=to_list_array(values, rows, len(texts)),
                )
                yield batch[row_slice].drop_columns("text").append_column(
                    "features", vectors
                ).cast(arrow_schema)

    return df.mapInArrow(featurize, schema)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the calibration slope and intercept. Label smoothing keeps them finite if the classes are separable."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ params)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-9 * np.eye(2)
        params += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return tuple(params.tolist()) if params[0] > 0 else (1.0, 0.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
