"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output and the data directory. All stages but the last
preserve the document schema. Documents are materialized to shared storage between stages, so losing an
executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from riskloom.llm.documents import unwrap_documents, wrap_documents
from riskloom.llm.line_templates import drop_recurring_lines
from riskloom.llm.piece_sampling import sample_pieces
from riskloom.llm.quality import score_quality, train_quality_model
from riskloom.llm.queries import build_standard_mix
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.vocabulary import load_vocabulary
from riskloom.queries.tables import get_table_path
from riskloom.sources.workspace import stage, staging_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Trains on the `labels` table."""
    model = train_quality_model(
        docs, spark.read.parquet(get_table_path(sf_dir, "labels"))
    )
    return (
        score_quality(wrap_documents(docs, "text"), model)
        .filter("kept")
        .select("document.*")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line template only in its first document, and drop documents left blank as a result."""
    cleaned = drop_recurring_lines(
        wrap_documents(docs, "doc_id", "text"), keep_first=True
    )
    retained = cleaned.filter((col("n_dropped_lines") == 0) | col("text").rlike(r"\S"))
    return _update_char_count(unwrap_documents(retained, {"text": col("text")}))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each cluster of exact or near duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the standard mix. Each document appears up to twice, in full or in part, or is dropped."""
    return _update_char_count(build_standard_mix(docs).documents())


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with sampled `piece_ids`, their count `n_pieces` and the round-trip check `lossless`."""
    return sample_pieces(docs, load_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Only the final stage's output remains in shared storage."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    *intermediate_stages, (_, final_transform) = STAGES
    with staging_scope(spark):
        for _, transform in intermediate_stages:
            with staging_scope(spark):
                docs = stage(transform(spark, docs, sf_dir), outlive_scope=True)
        return stage(final_transform(spark, docs, sf_dir), outlive_scope=True)


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
