"""The corpus pipeline on small tables with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

EXTRA = ("measures", "__measures__", "dropped", "overlap", "__overlap__", "mix", "copy", "__copy__", "shard", "slot", "component_id")
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in EXTRA)


def test_stages_keep_clean_documents_and_columns_with_clashing_names(spark, scratch):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["the", "of", "and", "to", "river", "stone", "quiet", "garden", "paper", "window", "light"])
                             + rng.choice(["", "", "ly", "s", "ing"]) for _ in range(n)).capitalize() + "."
    clean = [(i, say(80), f"s{i % 2}") for i in range(40)]
    passage = say(30)
    odd = [(50, None, "s0"), (51, "", None), (52, clean[3][1], "s1"), (53, clean[4][1] + " End.", None), clean[5],
           (54, f"{say(40)} {passage} {say(40)}", "s0")]
    rows = [(*row, *EXTRA) for row in clean + odd]
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.materialize(stage(spark, kept, scratch), name)
        assert kept.columns[:len(docs.columns)] == docs.columns
        found = {r["doc_id"] for r in kept.collect()}
        if name == "near duplicates":
            assert found == {i for i, *_ in clean} | {54}
        if name == "benchmark decontamination":
            assert found == {i for i, *_ in clean}
    assert kept.columns[len(docs.columns):] == ["shard_", "slot_"]
    assert all(tuple(r)[3:-2] == EXTRA for r in kept.collect())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), scratch).count() == 0
