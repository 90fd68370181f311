"""Each stage takes effect on what the stage before it kept."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, run


def test_stages_in_order(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in STAGES[:-1]:
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.5 * sizes[0]
    assert docs.where("text like '%[EMAIL]%'").count() and not docs.where(r"text rlike '\\w@\\w+[.]'").count()
    packed = run(spark, base)
    assert packed.select("doc_id").distinct().count() == sizes[4]
    assert packed.columns[-2:] == ["sequence_id", "offset"]
    assert not packed.where("size(ids) != length or length = 0").count()
