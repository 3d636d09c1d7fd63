"""From raw documents to token ids: a corpus pipeline whose stages are written and read again.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before it kept and
returns a DataFrame.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstate.llm import decontaminate, jobs, language_id, passages, segmentation, simhash
from sensorstate.llm.shared import joined_by_size, saved_table, table

# A document whose best language is less likely than this has no clear one.
LEAST_LANGUAGE_SCORE = 0.5


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or a clear language."""
    found = language_id.identify(docs, jobs.language_model(docs), keep=tuple(docs.columns))
    clear = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).select(*docs.columns)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the column that tells its rows apart: ``doc_id``, or a new one if ids are missing or repeated."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    # Stored, so that a row has the same key each time it is read.
    return saved_table(docs.withColumn("__row", F.monotonically_increasing_id())), "__row"


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest key, of each group of near duplicates."""
    rows, key = with_row_key(docs)
    groups = simhash.near_duplicates(rows, shingle=3, most_bits=3, key=key)
    others = saved_table(groups.where(F.col(key) != F.col("component_id")).select(key))
    return joined_by_size(rows, others, key, "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave a passage that several documents share in the first of them only."""
    rows, key = with_row_key(docs)
    return passages.without_passages(rows, passages.repeated_passages(rows, key=key), key=key).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows, key = with_row_key(docs)
    leaked = saved_table(decontaminate.leaks(rows, table(spark, data_dir, "benchmark"), key=key).select(key).distinct())
    return joined_by_size(rows, leaked, key, "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of each remaining document."""
    return segmentation.segmentations(docs, jobs.pieces(), samples=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", identified_language),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored before the next."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved_table(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
