"""Queries that run each corpus operator with its production settings over a full table in a data directory."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, size

from riskloom.llm.language_id import identify_language, fit_language_filters
from riskloom.llm.language_model import score_with_backoff
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.line_templates import drop_recurring_lines
from riskloom.llm.mixing import MixPlan, Source, mix_sources
from riskloom.llm.piece_sampling import sample_pieces
from riskloom.llm.quality import score_quality, train_quality_model
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.top_k_search import quantize, top_k_search
from riskloom.llm.vocabulary import load_vocabulary
from riskloom.queries.tables import get_table_path


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's surprisal under a leave-one-out trigram language model."""
    return score_with_backoff(_read_documents(spark, data_dir), order=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(_read_documents(spark, data_dir, "source")).usage()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in three or more distinct texts."""
    return drop_recurring_lines(_read_documents(spark, data_dir))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sampled SentencePiece encoding of each document, and whether it decodes losslessly."""
    return sample_pieces(_read_documents(spark, data_dir), load_vocabulary()).drop(
        "text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter flags, using a model trained on the `labels` table."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs,
        train_quality_model(
            docs, spark.read.parquet(get_table_path(data_dir, "labels"))
        ),
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumn("n_detections", size("detections").cast("bigint")).drop(
        "detections"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(
        _read_documents(spark, data_dir), load_vocabulary(), limit=4096
    ).drop("text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using an 80/20 train/holdout split. Rows with a null id are in neither split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = _read_documents(spark, data_dir, "lang")
    predictions = identify_language(
        docs.drop("lang"), fit_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors of every 20th embedding by inner product, after flooring to multiples of 1/64."""
    vectors = quantize(
        spark.read.parquet(get_table_path(data_dir, "embeddings")), scale=64
    )
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest `doc_id` in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the word count of `docs`, cycling source weights 3, 1, 2 and capped at two epochs."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle((3, 1, 2))))

    return mix_sources(docs, assign_weights, share=1.5, max_epochs=2)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, "documents")).select(
        "doc_id", "text", *extra_columns
    )
