"""Removed lines against comparing every line with all earlier ones."""

import random

from legwise.llm import line_dedup as d

from .tables import WORDS, documents, odd_documents


def edits(a, b):
    """Words to add, take out or change, cell by cell."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a, b):
    shorter = min(len(a), len(b))
    allowed = min(max(1, shorter // d.WORDS_PER_EDIT), d.MOST_EDITS)
    return shorter >= d.MIN_WORDS and abs(len(a) - len(b)) <= allowed and edits(a, b) <= allowed


def plain_dedup(texts):
    seen, out = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            words = line.strip(" ").split(" ")
            if not any(words == s or near(words, s) for s in seen):
                kept.append(line)
            seen.append(words)
        out.append("\n".join(kept))
    return out


def test_matches_comparing_all_lines(spark):
    rng = random.Random(11)
    lines = [" ".join(rng.choices(WORDS[:9], k=rng.randint(4, 14))) for _ in range(40)]
    for line in list(lines):
        for _ in range(4):
            words = line.split(" ")
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], [rng.choice(WORDS)]])
            lines.append(" " * rng.randint(0, 1) + " ".join(words))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 5]) for i in range(0, len(lines), 5)]
    got = {r.doc_id: r for r in d.without_repeated_lines(documents(spark, texts).repartition(5)).collect()}
    want = plain_dedup(texts)
    assert [got[i].text for i in range(len(texts))] == want
    assert sum(r.n_removed for r in got.values()) > 50


def test_longer_lines_may_differ_in_more_words(spark):
    rng = random.Random(5)
    lines = []
    for n_words in [*range(36, 64, 2), *range(70, 260, 13)]:
        base = [rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(n_words)]
        lines.append(" ".join(base))
        for _ in range(5):
            words = list(base)
            for _ in range(rng.randint(0, 3 + n_words // d.WORDS_PER_EDIT)):
                at = rng.choice([0, len(words), rng.randrange(len(words))])  # often at an end
                words[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], [rng.choice(WORDS)]])
            lines.append(" ".join(words))
    rng.shuffle(lines)
    texts = ["\n".join(lines[i:i + 3]) for i in range(0, len(lines), 3)]
    got = {r.doc_id: r.text for r in d.without_repeated_lines(documents(spark, texts).repartition(5)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_dedup(texts)


def test_large_groups_of_long_lines_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_WORDS", 500)
    rng = random.Random(8)
    base = [rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(70)]
    lines = []
    for _ in range(60):  # mostly too far from the first line, but often near another one
        words = list(base)
        for at in rng.sample(range(0, 70, 7), 3):
            words[at] = rng.choice(["new", "other"])
        lines.append(" ".join(words))
    got = {r.doc_id: r.text for r in d.without_repeated_lines(documents(spark, lines).repartition(5)).collect()}
    assert [got[i] for i in range(len(lines))] == plain_dedup(lines)
    assert 5 < sum(text != "" for text in got.values()) < 50


def test_rows_that_share_or_lack_an_id_keep_their_own_lines(spark):
    texts = ["first line\nonly here", "other line\nfirst line", "first line\nonly there"]
    for doc_id in (4, None):
        rows = d.without_repeated_lines(documents(spark, [(doc_id, t) for t in texts])).collect()
        kept = sorted(line for r in rows for line in r.text.split("\n") if line)
        assert kept == ["first line", "only here", "only there", "other line"]


def test_short_lines_go_if_equal_and_blank_ones_stay(spark):
    texts = ["All rights reserved.\n\none two", "one three\n\n\r\n All rights reserved.\n\r\none two"]
    got = d.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "one three\n\n\r\n\r"]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = d.without_repeated_lines(docs)
    assert rows.columns == [*docs.columns, "n_lines", "n_removed"]
    assert sorted(map(str, rows.drop("n_lines", "n_removed").collect())) == sorted(map(str, docs.collect()))
    assert d.without_repeated_lines(docs.limit(0)).count() == 0


def test_long_lines_are_not_compared_with_each_word_left_out(spark):
    lines = [(i, i, WORDS[:1] * n) for i, n in enumerate([6, d.LONG_LINE, d.LONG_LINE + 1, 500])]
    variants = d._variants(spark.createDataFrame(lines, "line_id int, first int, words array<string>"))
    assert {r.line_id: r["count"] for r in variants.groupBy("line_id").count().collect()} == {0: 7, 1: d.LONG_LINE + 1}
