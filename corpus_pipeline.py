"""Turns raw documents into packed training sequences, stage by stage.

``run(spark, folder)`` applies ``STAGES`` to the folder's ``documents``. Each
stage takes all that its predecessor kept; its result is written as Parquet
and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import decontaminate, language, lines, packing, queries, simhash
from tickmart.llm.staging import read, staged
from tickmart.session import new_work_dir


def _key() -> Column:
    """Names a document also if its id is null or repeated; null ids come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Keys, as ``doc_id``, and texts."""
    return docs.select(_key().alias("doc_id"), "text")


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents whose key is (``left_semi``) or isn't (``left_anti``) a ``doc_id`` of ``keys``."""
    found = keys.select(F.col("doc_id").alias("found_key")).distinct()
    return docs.join(found, _key().eqNullSafe(F.col("found_key")), how)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; texts without letters go."""
    return language.with_language(docs).where("lang_pred != 'und'").select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of nothing else; whole copies are left to the next stage."""
    return lines.drop_recurring_lines(docs, spare_copies=True).where(F.col("text").rlike(r"\S")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = simhash.near_duplicates(_keyed(docs), width=3, distance=3).where("doc_id = component_id")
    keys = staged(groups.groupBy("doc_id").count())
    repeated = _matching(docs, keys.where("count > 1"), "left_semi").dropDuplicates(["doc_id", "text"])
    return _matching(docs, keys.where("count = 1"), "left_semi").union(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _matching(docs, decontaminate.contaminated(_keyed(docs), read(spark, sf_dir, "benchmark")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document's tokens in sequences of 2048."""
    return packing.pack(docs, queries.word_tokenizer(), 2048)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_recurring_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
