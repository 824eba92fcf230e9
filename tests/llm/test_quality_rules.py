"""Counts against a plain version, cutoffs against their guarantee, odd rows."""

import math
import re

from pyspark.sql import functions as F

from legwise.llm import quality_rules as q

from .tables import WORDS, documents, odd_documents

LABELS = "doc_id long, quality int"


def plain_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = text.split("\n")
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_counts_match_a_plain_version():
    texts = ["", " ", "a b c d e a b c d e f", "x\nx\n\n \n \nx", "é# $ü |\n" * 3, " ".join(WORDS * 2), "a " * 12]
    for text in texts:
        assert tuple(q.text_stats(text).values())[:5] == plain_stats(text), text


def test_allowed_rejections_are_the_exact_binomial_bound():
    for n, risk, error in ((50, 0.1, 0.05), (400, 0.02, 0.01), (10, 0.01, 0.05)):
        tail = lambda k: sum(math.comb(n, i) * risk**i * (1 - risk)**(n - i) for i in range(k + 1))
        k = q.most_false_rejections(n, risk, error)
        assert (k < 0 or tail(k) <= error) and tail(k + 1) > error


def test_learns_to_reject_symbols_only_with_enough_good_examples(spark):
    good, bad = " ".join(WORDS), " ".join(w + "%%" for w in WORDS)
    for n, rejected in ((3000, True), (30, False)):
        docs = documents(spark, [good] * n + [bad] * 20)
        labels = docs.select("doc_id", F.when(F.col("text") == good, 1).otherwise(0).alias("quality"))
        kept = {r.text: r.kept for r in q.judge_documents(docs, labels).join(docs, "doc_id")
                .select("text", "kept").distinct().collect()}
        assert kept == {good: True, bad: not rejected}


def test_odd_rows(spark):
    docs, labels = odd_documents(spark), spark.createDataFrame([(None, None), (1, 1), (1, 0)], LABELS)
    rows = q.judge_documents(docs, labels).collect()
    assert len(rows) == 8 and all(r.kept == (not r.base_failed) for r in rows)
    kept = q.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == {None, 6}
    assert q.judge_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_only_counts_are_matched_with_labels(spark, monkeypatch):
    seen, learn = [], q.learn_cutoffs
    monkeypatch.setattr(q, "learn_cutoffs", lambda labelled: seen.append(labelled) or learn(labelled))
    docs = documents(spark, [" ".join(WORDS)] * 3)
    assert q.keep_good_documents(docs, spark.createDataFrame([(1, 1)], LABELS)).count() == 3
    assert "text#" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
