"""Jobs over a data folder that apply the corpus operators to whole tables.

Each is a function of the session and the folder, like ``tickmart.jobs``. The
tokenizer's folder comes from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import chat, decontaminate, extraction, language, lines, merkle, nearest, packing, resampling, simhash, toxicity, urls
from tickmart.llm.staging import read


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def remainder(column: str, by: int) -> Column:
    """A fixed share of rows: the CRC-32 of the id as text, modulo ``by``."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string")), F.lit(by)), F.lit(0))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its place."""
    return decontaminate.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents less the lines whose template an earlier document has."""
    return lines.drop_recurring_lines(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048."""
    return packing.pack(read(spark, root, "documents"), word_tokenizer(), 2048)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read(spark, root, "documents"), width=3, distance=3)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages; a third of the documents is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = remainder("doc_id", 3) == 1
    found = language.identify(docs, train=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL with the filter's verdict."""
    return urls.judge(read(spark, root, "pages"), URL_RULES)


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return chat.perspectives(read(spark, root, "conversations"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.main_text(read(spark, root, "pages"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The documents' Merkle manifest, checked against texts of which a third were lower-cased since."""
    text = F.col("text")
    changed = F.when(remainder("doc_id", 3) == 0, F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)
    return merkle.manifest(read(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], key="doc_id", by="lang", current={"text": changed})


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"), percent=10, seed=2024)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; a fifth is held out from learning."""
    held_out = remainder("doc_id", 5) == 0
    labels = read(spark, root, "labels").where(~held_out)
    return toxicity.scored(read(spark, root, "documents"), labels, "toxic").withColumn("held_out", held_out)
