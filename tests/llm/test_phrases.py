"""Phrases and their figures equal those of a plain count of every piece."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from legwise.llm import phrases

from .tables import documents, odd_documents


def plain_collocations(rows, most, least, longest=4):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1)
                          for i in range(len(words) - k + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, more), n in counts.items() if other == lang and len(more) > len(words) and n >= least
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang, rows in found.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]


@pytest.mark.parametrize("chunks", [1, 9])
def test_equals_a_plain_count(spark, chunks):
    dice = random.Random(3)
    words = ["New", "york", "city", "hall", "é", "你好", "a\x1cb", "x-y"]
    texts = ["".join(dice.choice(words) + dice.choice([" ", " ", " \t", ", ", ".\n"]) for _ in range(60))
             for _ in range(40)] + [None, "", " . ", "New York City Hall " * 9]
    langs = [dice.choice(["en", "fr", None]) for _ in texts]
    got = phrases.find_collocations(documents(spark, texts, lang=langs).repartition(chunks), most=25, least=5)
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(zip(langs, texts), 25, 5))


def test_chunks_keep_rows_and_order(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 10)
    texts = ["a" * n for n in (3, 3, 3, 3, 25, 1, 0, 12, 12, 4)]
    batches = [pa.RecordBatch.from_arrays([pa.array(part, pa.string())], ["text"]) for part in (texts[:5], texts[5:], [])]
    chunks = [c["text"].to_pylist() for c in phrases.in_chunks(batches)]
    assert [t for c in chunks for t in c] == texts
    assert all(len(c) == 1 or sum(map(len, c)) <= 10 for c in chunks)


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    rows = [(r["lang"], r["text"]) for r in odd.collect()]
    got = phrases.find_collocations(odd, most=50, least=2)
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, 50, 2))
    assert phrases.find_collocations(odd.limit(0)).count() == 0
