"""All stages of the corpus pipeline in a row, each judged on what the one before kept."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm.tables import materialise, read_documents
from tests.llm.test_text_operators import _components, _sets


def test_stages_take_effect_and_keep_other_columns(spark, small_dir):
    docs = read_documents(spark, small_dir)
    # Columns that stages might name themselves, and one more copy of every tenth document.
    docs = docs.unionByName(docs.where("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + 1_000_000))
    docs = docs.withColumns({c: F.concat(F.lit(f"{c}:"), "doc_id") for c in ("_row", "row", "_found", "_doc", "n")})
    # The addresses are made up for the test.
    docs = docs.withColumn("text", F.when(F.expr("doc_id % 5 = 1"), F.concat("text", F.lit(" ana"), "doc_id", F.lit("@mail.example"))).otherwise(F.col("text")))
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = materialise(stage(spark, docs, small_dir), "stage")
        if name != "packing":
            assert kept.columns == docs.columns
            assert kept.where("_row <> concat('_row:', doc_id) or _found <> concat('_found:', doc_id)").isEmpty()
        after[name] = docs = kept

    texts = {name: {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}
             for name, df in after.items() if name != "packing"}
    assert set(texts["language ID"]) > set(texts["quality rules"])
    groups = _components(_sets(texts["quality rules"]))
    assert set(texts["near duplicates"]) == set(groups.values()) < set(groups)
    assert set(texts["personal data"]) == set(texts["near duplicates"])
    holding = {name: sum("@mail.example" in t for t in texts[name].values()) for name in ("near duplicates", "personal data")}
    assert holding["near duplicates"] > 0 and holding["personal data"] == 0
    assert {r[0] for r in after["packing"].select("doc_id").distinct().collect()} == set(texts["personal data"])
