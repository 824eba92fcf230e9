"""Small corpora that the tests build."""

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river runs past old mills and under seven stone bridges before it meets a wide grey sea".split()


def documents(spark: SparkSession, texts, **columns) -> DataFrame:
    """Documents numbered from 0, or (doc_id, text) pairs; ``columns`` may give lang and source by position."""
    rows = []
    for i, t in enumerate(texts):
        doc_id, text = t if isinstance(t, tuple) else (i, t)
        lang, source = (columns.get(c, [d] * len(texts))[i] for c, d in (("lang", "en"), ("source", "web")))
        rows.append((doc_id, text, lang, source, len(text or "")))
    return spark.createDataFrame(rows, DOCS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls, empty texts, repeated rows, odd white space, a long text, and extra columns with clashing names."""
    long_text = " ".join(f"{w}{i}" for i in range(3000) for w in WORDS[:3])
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, None), (3, ""), (None, " ".join(WORDS)), (5, " \n\t \n"),
                             (6, long_text), (7, "é ß 你好 \x1c x" * 9)], lang=[None] + ["en"] * 7,
                     source=["b", "b", None, "a", "a", "a", "", "b"])
    extra = {"stats": "x", "kept": "y", "size": "z", "copies": "q", "line_numbers": "n", "document_key": "k",
             "similar_id": "s", "a.b": "dot"}
    return docs.selectExpr("*", *[f"'{v}' AS `{k}`" for k, v in extra.items()])
