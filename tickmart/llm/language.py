"""Language identification with string kernels.

The kernel of two texts is the share of byte n-grams of one to three bytes
that both contain (presence, not counts), over a blended spectrum. Landmark
texts span the kernel's space (Nyström), and kernel ridge regression learns
one language against the rest in it. As the kernel is a product of presence
vectors, the landmarks and weights of a language fold into one vector, so a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickmart.llm.staging import staged

# One, two and three bytes: each has its own part of the presence vector.
PARTS = (256, 4096, 12288)
SIZE = sum(PARTS)
ROWS_AT_ONCE = 256
_LETTER = re.compile(r"[^\W\d_]")  # and fractions, powers and the like


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text: its n-grams, with the length of 1."""
    rows = np.zeros((len(texts), SIZE), "f4")
    for row, text in zip(rows, texts, strict=True):
        one = np.frombuffer(b" %s " % " ".join(text.lower().split()).encode(), "u1")
        row[one] = 1
        two = one[:-1].astype("u4") << 8 | one[1:]
        row[PARTS[0] + (two * np.uint32(2654435761) >> 20)] = 1
        three = (two[:-1] << 8 | one[2:]) * np.uint32(2654435761)
        row[PARTS[0] + PARTS[1] + ((three >> 16) * np.uint32(PARTS[2]) >> 16)] = 1
        row /= np.sqrt(row.sum())
    return rows


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        return presence(texts) @ self.weights


def fit(texts: list[str], labels: list[str], landmarks: int = 256, ridge: float = 1e-2) -> Model:
    """Kernel ridge regression on the Nyström features of ``texts``."""
    languages = sorted(set(labels))
    known = presence(texts)
    chosen = known[np.linspace(0, len(texts) - 1, min(max(landmarks, 2 * len(languages)), len(texts))).astype(int)]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype("f8"))
    values, vectors = values[keep := values > 1e-6 * values[-1]], vectors[:, keep]
    project = chosen.T @ (vectors / np.sqrt(values))
    features = known @ project
    target = np.where(np.array(labels)[:, None] == np.array(languages)[None], 1.0, -1.0)
    share = 1 / np.maximum(1, (target > 0).sum(0))  # rare languages weigh as much as frequent ones
    weight = share[[languages.index(x) for x in labels]][:, None]
    gram = features.T @ (features * weight) + ridge * np.eye(features.shape[1])
    return Model(languages, (project @ np.linalg.solve(gram, features.T @ (target * weight))).astype("f4"))


def labelled_sample(docs: DataFrame, label: str, per_language: int, most_texts: int) -> tuple[list[str], list[str]]:
    """About ``per_language`` texts of each label, fewer if there are many labels, but at least one."""
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    known = docs.where(F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", F.col(label).alias("label"), drawn.alias("drawn"))
    labels = staged(known.groupBy("label").agg(F.count("*").alias("count"), F.min("drawn").alias("least")))
    each = min(per_language, most_texts / max(1, labels.count()))
    some = known.join(F.broadcast(labels), "label").where((F.col("drawn") < each / F.col("count")) | (F.col("drawn") == F.col("least")))
    rows = sorted((r["text"], r["label"]) for r in some.select("doc_id", "text", "label").distinct().collect())
    return [r[0] for r in rows], [str(r[1]) for r in rows]


def with_language(docs: DataFrame, train: Column | None = None, label: str = "lang", per_language: int = 250, most_texts: int = 8000) -> DataFrame:
    """Predict the language of every text.

    Learns from the rows where ``train`` holds (all, if None) and ``label``
    isn't null: from a sample of every label, about ``per_language`` texts each,
    or fewer where that would be over ``most_texts`` in all. Predictions use the
    whole text and nothing else. A null text, or one without letters, is
    ``und`` with score 0; so is every text if there is nothing to learn from.
    Repeated rows come back repeated; an empty table gives no rows.

    Returns all columns of ``docs`` with ``lang_pred`` and ``score`` (replaced
    if there). The score is the best language's share of the languages'
    exponentiated regression values. Rows stay where they are: nothing is
    shuffled.
    """
    source = docs if train is None else docs.where(train)
    texts, labels = labelled_sample(source.select("doc_id", F.col("text").cast("string"), label), label, per_language, most_texts)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, labels) if texts else None)

    rows = docs.drop("lang_pred", "score")
    at = rows.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(start, ROWS_AT_ONCE)
                texts = [t or "" for t in some.column(at).to_pylist()]
                names, sure = np.full(len(texts), "und", object), np.zeros(len(texts))
                lettered = [i for i, t in enumerate(texts) if has_letter(t)]
                if lettered and model.value:
                    values = np.exp(4 * model.value.scores([texts[i] for i in lettered]).astype("f8"))
                    names[lettered] = np.array(model.value.languages, object)[values.argmax(1)]
                    sure[lettered] = values.max(1) / values.sum(1)
                found = [*some.columns, pa.array(names, pa.string()), pa.array(sure)]
                yield pa.RecordBatch.from_arrays(found, [*some.schema.names, "lang_pred", "score"])

    schema = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(predict, schema)


def identify(docs: DataFrame, train: Column | None = None, label: str = "lang") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, as ``with_language`` finds them."""
    found = with_language(docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col(label).alias("known"), (F.lit(True) if train is None else train).alias("learn")), F.col("learn"), "known")
    return found.select("doc_id", "lang_pred", "score")
