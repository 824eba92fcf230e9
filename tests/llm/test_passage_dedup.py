"""Removed bytes against looking up every 50-byte string, and the suffix order against sorting."""

import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from legwise.llm import passage_dedup as p

from .tables import WORDS, documents, odd_documents


def plain_rest(texts):
    seen, out = set(), []
    for text in texts:
        data = text.encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + j for i, x in enumerate(strings) if x in seen for j in range(50)}
        seen.update(strings)
        out.append(bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def test_matches_looking_up_every_string(spark, monkeypatch):
    monkeypatch.setattr(p, "GROUP_BYTES", 3000)
    rng = random.Random(9)
    passages = [" ".join(rng.choices(WORDS + ["é", "ß"], k=rng.randint(8, 40))) for _ in range(12)]
    texts = [" ".join(rng.choice([rng.choice(passages)[rng.randint(0, 30):], f"new{rng.random()}", "aaaa" * 20])
                      for _ in range(rng.randint(1, 7))) for _ in range(60)]
    docs = documents(spark, texts)
    want = plain_rest(texts)
    assert [bytes(r.kept_bytes) for r in p.without_repeats(docs).orderBy("doc_id").collect()] == want
    rows = p.summarise_repeats(docs).orderBy("doc_id").collect()
    assert [r.kept_sha256 for r in rows] == [hashlib.sha256(w).hexdigest() for w in want]
    assert [r.n_bytes - r.n_removed for r in rows] == list(map(len, want))


def test_suffix_ranks_match_sorting():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 600).astype(np.uint8)
    data[300:450] = data[:150]
    starts = np.arange(0, 540)
    ranks = p.suffix_ranks(np.concatenate([data, np.zeros(8, np.uint8)]), starts)
    strings = [data[s:s + 50].tobytes() for s in starts]
    order = np.argsort(ranks, kind="stable")
    assert [strings[i] for i in order] == sorted(strings)
    assert len(set(ranks.tolist())) == len(set(strings))


def test_equal_strings_have_one_anchor_at_the_same_place():
    rng = random.Random(4)
    owners = {}
    for _ in range(40):
        data = "".join(rng.choice(["aaaa" * 9, "abcabc" * 7, "one other text ", rng.choice(WORDS)]) for _ in range(20)).encode()
        first, last, shift, grams = p.stretches(data)
        assert first[0] == 0 and last[-1] == len(data) - 50 and (first[1:] == last[:-1] + 1).all()
        for a, b, s, gram in zip(first, last, shift, grams):
            for i in range(a, b + 1):
                assert 0 <= a + s - i <= p.REACH
                assert owners.setdefault(data[i:i + 50], (a + s - i, gram)) == (a + s - i, gram)


def test_a_passage_of_many_documents_is_sorted_once(spark):
    text = " ".join(f"{word}{i}" for i in range(9) for word in WORDS)
    grams = p.stretches(text.encode())[3]
    docs = documents(spark, [f"{text} {i}" for i in range(300)])
    shared = (p._documents(docs, p._packed_text("text").alias("packed"))
              .withColumn("grams", F.array(*map(F.lit, grams[:-9].tolist()))))
    around = shared.mapInArrow(p._surroundings, "doc_id long, text_a long, text_b long, position long, context binary")
    rows = p.distinct_contexts(around, 1).collect()
    assert around.count() == 300 * len(rows) and {(r.first, r.last) for r in rows} == {(0, 299)}


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    passage = "one passage of well over fifty bytes that several rows hold at once"
    rows = [(1, f"{passage} a"), (1, f"{passage} b"), (2, f"{passage} c"), (2, "quite another text of more than fifty bytes, found nowhere else"),
            (3, f"{passage} a"), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {(r.doc_id, r.text): bytes(r.kept_bytes).decode() for r in p.without_repeats(docs).collect()}
    assert left == {row: {2: "c", 3: ""}.get(row[0], row[1]) if row[0] and passage in row[1] else row[1] for row in rows}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = p.summarise_repeats(docs).collect()
    assert len(rows) == 8 and all(r.n_removed == 0 for r in rows)
    assert p.without_repeats(docs).columns == [*docs.columns, "kept_bytes"]
    assert p.summarise_repeats(docs.limit(0)).count() == 0


def test_repeats_are_stored_before_texts_are_read_again(spark):
    found = p.repeated_passages(documents(spark, [" ".join(WORDS * 5) + end for end in (" a", " b")]))
    assert len({os.path.dirname(file) for file in found.inputFiles()}) == 1
