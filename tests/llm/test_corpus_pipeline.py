"""The corpus pipeline on small documents made up for the test."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SYLLABLES = {"aa": "ka lo mi nu ra to".split(), "bb": "tre sch ung ber ich".split()}


def prose(seed, count, lang="aa"):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES[lang], draw.integers(1, 5))) for _ in range(count))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage of the pipeline returns, by the stage's name."""
    item, notice = prose(1000, 40), prose(1001, 12)
    texts = {i: prose(i, 120 + i, "ab"[i % 2] * 2) for i in range(40)}
    texts |= {
        50: texts[3],  # a copy
        51: texts[4] + " " + texts[4].split()[0],  # nearly one
        52: f"{prose(52, 60)} {item} {prose(53, 60)}",
        53: None,
        54: "",
        55: "12 34 !",
        56: f"{prose(56, 90)}\n{notice}",
        57: f"{prose(57, 90)}\n{notice}",
    }
    root = str(tmp_path_factory.mktemp("run-corpus"))
    rows = [(i, t, "ab"[i % 2] * 2 if i < 40 else None, "made up", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    found, now = {"documents": docs}, docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, now, root).write.parquet(f"{root}/{number}")
        found[name] = now = spark.read.parquet(f"{root}/{number}")
    return found


def ids(docs):
    return sorted(r["doc_id"] for r in docs.select("doc_id").collect())


def test_each_stage_takes_out_its_own_and_keeps_clean_documents(stages):
    clean = [*range(40)]
    assert ids(stages["language identification"]) == [*clean, 50, 51, 52, 56, 57]
    assert ids(stages["line dedup"]) == [*clean, 50, 51, 52, 56, 57]
    left = {r["doc_id"]: r["text"] for r in stages["line dedup"].collect()}
    before = {r["doc_id"]: r["text"] for r in stages["documents"].collect()}
    assert left[57] == before[57].split("\n")[0]
    assert all(left[i] == before[i] for i in left if i != 57)
    assert ids(stages["near-duplicate removal"]) == [*clean, 52, 56, 57]
    assert ids(stages["benchmark decontamination"]) == [*clean, 56, 57]
    for name in list(stages)[1:-1]:
        assert stages[name].columns == stages["documents"].columns


def test_all_tokens_of_kept_documents_are_packed(stages):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kept = stages["benchmark decontamination"].collect()
    want = {r["doc_id"]: len(known.encode(r["text"], add_special_tokens=False).ids) + 1 for r in kept}
    got = stages["best-fit packing"].groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] for r in got} == want


def test_null_and_repeated_ids_name_no_other_document(spark, tmp_path):
    item = prose(1000, 40)
    rows = [(None, prose(70, 90)), (None, prose(71, 90)), (None, prose(71, 90)), (1, prose(72, 90)), (1, prose(73, 90)), (None, item), (1, item + " ka"), (2, prose(70, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    clean = [(1, prose(72, 90)), (1, prose(73, 90)), (2, prose(70, 90)), (None, prose(71, 90))]
    assert {tuple(r) for r in once.collect()} - {(None, item), (1, item + " ka")} == set(clean)
    assert once.where("doc_id is null").count() <= 2
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in docs.collect() if item not in r["text"])


def test_only_whole_copies_keep_recurring_lines(spark):
    one, two, three, four = (prose(80 + i, 20 + i) for i in range(4))
    texts = [f"{one}\n{two}", f"{two}\n{three}\n{four}", f"{two}\n{three}\n{four}", f"{one}\n{three}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_recurring_lines(spark, docs, "").collect()}
    assert got == {0: texts[0], 1: f"{three}\n{four}", 2: f"{three}\n{four}"}
