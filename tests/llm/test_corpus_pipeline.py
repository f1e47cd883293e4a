"""The whole pipeline over the small tables."""

import os

import corpus_pipeline
from layerworks.llm.queries import table
from tests.conftest import data_root
from tests.llm.odd_texts import edited, frame, prose


def test_stages_narrow_the_corpus_and_keep_its_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = table(spark, folder, "documents")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "epoch", "block", "position"]
    ids = {r[0] for r in out.select("doc_id").distinct().collect()}
    assert ids and ids < {r[0] for r in docs.select("doc_id").collect()}


def test_each_stage_removes_or_changes_what_it_is_for(spark, scratch_dir):
    passage, base = prose(11, 40), prose(30, 200)
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    leaked = f"{prose(31, 100)} {passage} {prose(32, 80)}"
    key = "AKIA" + "Q7ZK" * 4  # made up for the test
    rows = [(1, base), (2, edited(base, [9])), (3, leaked), (4, f"{prose(33, 150)} {key}"), (5, prose(34, 150)), (None, prose(35, 150)), (None, None)]
    docs = frame(spark, rows)
    stages = dict(corpus_pipeline.STAGES)

    def left(stage, frame):
        out = stages[stage](spark, frame, scratch_dir)
        assert out.columns[: len(docs.columns)] == docs.columns
        return {(r["doc_id"], r["text"]) for r in out.collect()}

    everything = set(rows)
    assert left("near copies", docs) == everything - {rows[1]}
    assert left("benchmark passages", docs) == everything - {rows[2]}
    masked = left("secrets", docs)
    assert masked - everything and {i for i, _ in masked - everything} == {4} and not any(key in (t or "") for _, t in masked)
