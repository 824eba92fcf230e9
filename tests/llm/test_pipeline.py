"""All stages in a row, and the columns that they keep."""

import corpus_pipeline
from pyspark.sql import functions as F

from legwise.session import cut_lineage


def test_stages_keep_columns_and_pack_all_that_is_left(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns, name
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < before
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
