"""The manifest, resampling and toxicity operators against plain-Python versions, on rows made up for the tests."""

import math
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickmart.llm import merkle, ordering, resampling, toxicity

ROWS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, an empty and a long text, a repeated row, a repeated id and clashing column names."""
    rows = [(i, f"Text {i} of Words", ("en", "de", None)[i % 3 if i % 7 else 0], f"s{i % 5}", i) for i in range(90)]
    rows += [(None, "no id", "en", None, None), (None, None, None, None, None), (7, "another seven", "en", "s", 3), (200, "", "fr", "s", 0), (201, "Long Words " * 9000, "en", "s", 1)]
    rows += [(202, "same", "de", "s", 4)] * 3
    df = spark.createDataFrame(rows, ROWS)
    return df.withColumns({c: F.lit("clash") for c in ("tree", "position", "digest", "key", "size", "rank", "_row")})


def encoded(row):
    values = (row["doc_id"], row["source"], row["lang"], row["text"])
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes, siblings):
    """The root over ``(digest, rows below)``, noting each row's siblings on the way."""
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for i, (_, below) in enumerate(run):
                for row in below:
                    siblings.setdefault(row, []).append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
            parents.append((sha("".join(d for d, _ in run)), [row for _, below in run for row in below]))
        nodes = parents
    return nodes[0]


def test_manifest_equals_plain_version(docs):
    columns = ["doc_id", "source", "lang", "text"]
    current = {"text": F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))}
    rows = [r.asDict() for r in docs.collect()]
    siblings, trees, subroots = {}, {}, {}
    for place, row in enumerate(rows):
        trees.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, sha(encoded(row)), place))
    tops = []
    for lang in sorted(trees, key=lambda x: (x is not None, x or "")):
        tops.append(climb([(digest, [place]) for _, _, digest, place in sorted(trees[lang])], siblings))
        subroots |= dict.fromkeys(tops[-1][1], tops[-1][0])
    root = climb(tops, siblings)[0]
    want = []
    for place, row in enumerate(rows):
        now = dict(row)
        if row["doc_id"] is not None and row["doc_id"] % 3 == 0 and row["text"] is not None:
            now["text"] = row["text"].upper()
        folded = sha(encoded(now))
        for left, right in siblings[place]:
            folded = sha(left + folded + right)
        proof = sha("".join(left + right for left, right in siblings[place]))
        want.append((str(row["doc_id"]), sha(encoded(row)), subroots[place], root, proof, folded, folded == root))
    got = merkle.manifest(docs, columns, key="doc_id", by="lang", current=current)
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == sorted(want)
    assert {r["verified"] for r in merkle.manifest(docs, columns, key="doc_id", by="lang").collect()} == {True}


def test_manifest_of_several_blocks_and_of_nothing(spark):
    """More rows than a block holds give the same root as hashing level by level."""
    many = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("x").alias("lang"))
    got = merkle.manifest(many, ["doc_id"], key="doc_id", by="lang").agg(F.min("root"), F.max("folded_root"), F.count("*")).first()
    root = climb([(sha(f"{len(str(i))}:{i}"), []) for i in range(9000)], {})[0]
    assert tuple(got) == (root, root, 9000)
    assert merkle.manifest(many.limit(0), ["doc_id"], key="doc_id", by="lang").count() == 0


def test_places_follow_the_order_within_groups(spark):
    rows = spark.range(500).select((F.col("id") % 3).cast("string").alias("g"), F.floor(F.col("id") / 100).alias("v"))
    got = ordering.numbered(rows, [F.col("v").desc()], by="g").collect()
    for group in "012":
        own = sorted((r["position"], -r["v"]) for r in got if r["g"] == group)
        assert [p for p, _ in own] == list(range(len(own))) and [v for _, v in own] == sorted(v for _, v in own)
        assert {r["size"] for r in got if r["g"] == group} == {len(own)}


def test_crc_matrices_equal_single_crcs():
    draw = np.random.default_rng(0)
    features = [draw.bytes(n) for n in draw.integers(1, 40, 500)] + [b"", b"x" * 5000]
    assert resampling.crcs(features).tolist() == [zlib.crc32(f) for f in features]
    assert resampling.crcs([]).tolist() == []


def features_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_version(spark, docs, longest):
    texts = ["words of text", None, "Über-text 12 of"]
    target = spark.createDataFrame([(t, 1) for t in texts], "text string, doc_id int")
    buckets, percent = 50, 30

    def counts(all_texts):
        found = np.zeros(buckets)
        for text in all_texts:
            for feature in features_of(text, longest)[1]:
                found[zlib.crc32(feature.encode()) % buckets] += 1
        return found

    rows = docs.select("doc_id", "text").collect()
    source, wanted = counts(r["text"] for r in rows), counts(texts)
    gain = [math.floor(1000 * math.log((t + 1) * (source.sum() + buckets) / ((s + 1) * (wanted.sum() + buckets)))) for s, t in zip(source, wanted, strict=True)]
    want, drawable = [], []
    for r in rows:
        words, features = features_of(r["text"], longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in features)
        noise = int(sha(f"5:{'' if r['doc_id'] is None else r['doc_id']}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        want.append((str(r["doc_id"]), len(features), weight, score))
        drawable += [score] if len(words) >= 3 else []
    got = resampling.resample(docs, target, percent, 5, longest=longest, buckets=buckets, least_words=3).collect()
    assert sorted((str(r["doc_id"]), *r[1:4]) for r in got) == sorted(want)
    drawn = sorted((r["rank"], r["score"]) for r in got if r["rank"])
    assert [s for _, s in drawn] == sorted(drawable, reverse=True)[: len(drawable) * percent // 100]
    assert [rank for rank, _ in drawn] == list(range(1, len(drawn) + 1))


def test_resampling_of_empty_tables(spark, docs):
    assert resampling.resample(docs.limit(0), docs, 10, 1).count() == 0
    assert resampling.resample(docs, docs.limit(0), 10, 1).count() == docs.count()


@pytest.fixture(scope="module")
def comments(spark):
    """Invented comments; toxic ones hold made-up insults of one stem, and every twentieth label is wrong."""
    draw = np.random.default_rng(1)
    rows = []
    for i in range(1200):
        toxic = i % 6 == 0
        words = ["".join(draw.choice(list("aeioulmnrst"), 5)) for _ in range(draw.integers(20, 200))]
        for _ in range(1 + len(words) // 40 if toxic else 0):
            words[draw.integers(len(words))] = "grolm" + draw.choice(["", "ak", "ert", "inga"])
        rows.append((i, " ".join(words), int(toxic), int(toxic != (i % 20 == 0))))
    return spark.createDataFrame(rows, "doc_id long, text string, truth int, mark int").withColumn("score", F.lit("clash"))


def test_toxicity_finds_held_out_comments(comments):
    labels = comments.where("doc_id % 5 != 0").select("doc_id", "mark")
    found = {r["doc_id"]: r for r in toxicity.scored(comments, labels, "mark").collect()}
    held = [r for r in comments.collect() if r["doc_id"] % 5 == 0]
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    assert np.mean([found[r["doc_id"]]["predicted"] == r["truth"] for r in held]) > 0.97


def test_toxicity_of_odd_rows(spark, docs, comments):
    marks = comments.select("doc_id", "mark")
    odd = docs.select("doc_id", "text").union(comments.select("doc_id", "text"))
    found = toxicity.scored(odd, marks.union(marks).union(spark.createDataFrame([(None, 1), (3, None), (4, 9)], "doc_id long, mark int")), "mark")
    assert found.where("score is null").count() == 0 and found.count() == odd.count()
    assert toxicity.scored(docs, marks.limit(0), "mark").agg(F.max("score")).first()[0] == 0
    assert toxicity.scored(docs.limit(0), marks, "mark").count() == 0


def test_label_model_tells_voters_that_repeat_each_other():
    """Five copies of one poor voter count as one; three good voters that differ win."""
    draw = np.random.default_rng(2)
    truth = draw.random(4000) < 0.3
    good = [np.where(draw.random(4000) < 0.1, ~truth, truth) for _ in range(3)]
    poor = np.where(draw.random(4000) < 0.35, ~truth, truth)
    label = np.where(draw.random(4000) < 0.05, ~truth, truth).astype(float)
    found = toxicity.true_class(np.array([*good, *[poor] * 5], float).T, label, np.ones(4000))
    assert np.mean((found > 0.5) == truth) > 0.97
