"""Held-out accuracy on two kinds of text, and odd rows."""

import random

from pyspark.sql import functions as F

from legwise.llm import compression_classifier as c

from .tables import WORDS, documents, odd_documents


def test_held_out_accuracy(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(WORDS, k=60)) for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=60)) for _ in range(150)]
    docs = documents(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    scores = c.score_documents(docs, labels).toPandas()
    assert 0.1 < scores["held_out"].mean() < 0.3 and scores["score"].between(0, 1).all()
    held = scores[scores["held_out"]]
    assert ((held["score"] > 0.5) == (held["doc_id"] < 150)).mean() > 0.95
    # Labels of held-out documents change nothing.
    flipped = labels.withColumn("quality", F.when(c.is_held_out(F.col("doc_id")), 1 - F.col("quality"))
                                .otherwise(F.col("quality")))
    assert c.score_documents(docs, flipped).toPandas().equals(scores)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (None, 0), (6, None)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        assert all(0 <= r.score <= 1 for r in c.score_documents(docs, given).collect())
    assert c.score_documents(docs.limit(0), labels).count() == 0
