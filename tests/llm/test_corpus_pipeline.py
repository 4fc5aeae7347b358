"""Each stage of the pipeline on odd rows, with columns of the user's own."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, `a.b` string, n_words string, quality_score string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with labels and benchmark, and made-up documents: a repeated row, nulls and empty texts among them."""
    draw, folder = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(80)]
    item = " ".join(draw.choices(words, k=20))
    texts[5] = texts[4]
    texts[7] = " ".join(texts[6].split()[:30] + texts[7].split()[30:])
    texts[9] += " " + item
    rows = [(i, t, f"b{i}", "mine", "own", len(t)) for i, t in enumerate(texts)]
    rows += [rows[3], (100, None, "x", None, None, None), (101, "", "y", "", "", 0), (None, "only these words", "z", "mine", "own", 3)]
    spark.createDataFrame([(i, i % 2) for i in range(0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame(rows, COLUMNS), folder


@pytest.mark.parametrize("stage", range(5))
def test_stages_keep_columns_and_take_odd_rows(spark, corpus, stage):
    docs, folder = corpus
    name, made = corpus_pipeline.STAGES[stage]
    out = made(spark, docs, folder)
    assert made(spark, docs.limit(0), folder).count() == 0
    if name == "packing":
        assert {r.doc_id for r in out.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
        return
    assert out.schema.names == docs.schema.names
    rows = out.collect()
    assert {(r.doc_id, r["a.b"], r.n_words, r.quality_score) for r in rows} <= {(r.doc_id, r["a.b"], r.n_words, r.quality_score) for r in docs.collect()}
    kept = {r.doc_id: r.text for r in rows}
    gone = {r.doc_id for r in docs.select("doc_id").collect()} - kept.keys()
    assert gone == {"quality": set(), "near duplicates": {5}, "repeated passages": set(), "benchmark leaks": {9}}[name]
    if name == "repeated passages":
        assert (kept[5], len(kept[7].split())) == ("", 30)
        assert all(r.n_chars == len(r.text) for r in rows)
