"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, documents, tmp_path):
    """The e-mail address is made up for the test."""
    rng = random.Random(17)

    def text(n=120):
        return ".\n".join(" ".join(f"w{rng.randrange(10**5)}x" for _ in range(n // 6)) for _ in range(6))

    item, copied = text(40), text()
    rows = [(i, text()) for i in range(20)]
    rows += [(30, copied), (31, copied), (40, text() + "\n" + item), (50, "### " * 400), (60, None)]
    rows += [(70, text() + " write to jane.doe@mail7.example.com")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(seen["quality"]) == {*range(20), 30, 31, 40, 70}
    assert set(seen["near_duplicates"]) == {*range(20), 30, 40, 70}
    assert set(seen["decontamination"]) == {*range(20), 30, 70}
    assert set(seen["personal_data"]) == {*range(20), 30, 70}
    assert "jane.doe@" in seen["decontamination"][70] and "jane.doe@" not in seen["personal_data"][70]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(20), 30, 70}


def test_odd_tables(spark, documents, tmp_path):
    """Repeated rows, columns with the operators' own names, no text lengths, and no rows at all."""
    rng = random.Random(18)
    good = " ".join(f"w{rng.randrange(10**5)}x" for _ in range(100)) + "."
    names = ["n_replaced", "row", "base", "piece", "kept", "fingerprint", "others"]
    docs = documents([(1, good), (1, good), (2, None)]).drop("n_chars").withColumns({n: F.lit(n) for n in names})
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    for name, rows, kept in (("some", docs, 1), ("none", docs.limit(0), 0)):
        folder = f"{tmp_path}/{name}"
        rows.write.parquet(f"{folder}/documents.parquet")
        items.write.parquet(f"{folder}/benchmark.parquet")
        left = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, folder)
            assert left.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in left.collect()} == ({tuple(names)} if kept else set())
        assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == kept
