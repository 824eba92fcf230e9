"""Groups against comparing all pairs, for many sizes and degrees of similarity."""

import random

import numpy as np

from legwise.llm import similar_documents as s

from .tables import WORDS, documents, odd_documents


def grams(text, n):
    words = (text or "").encode().lower().split()
    n = min(n, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def plain_groups(texts, n, percent):
    sets, group = [grams(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def corpus(rng, n_groups):
    """Groups of a text and copies of it with a few words changed, of 1 to 400 words."""
    texts = []
    for g in range(n_groups):
        base = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(rng.choice([1, 2, 5, 12, 20, 40, 90, 400]))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randint(0, 9))
            texts.append(" ".join(copy))
    return texts


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(s, "BLOCK_NGRAMS", 3000)  # clusters of several blocks
    texts = corpus(random.Random(7), 60) + ["", None, "A b C", "a B c"]
    for n, percent in ((3, 90), (5, 80)):
        rows = {r.doc_id: r for r in s.find_similar(documents(spark, texts), n, percent).collect()}
        assert [rows[i].component_id for i in range(len(texts))] == plain_groups(texts, n, percent)
        assert [rows[i].n_shingles for i in range(len(texts))] == [len(grams(t, n)) for t in texts]


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        index = s.SegmentIndex(percent)
        for _ in range(1500):
            size = int(rng.integers(1, 300))
            both = rng.integers(0, 2**64, size, dtype=np.uint64)
            apart = (100 - percent) * size // percent  # as many as the union can hold at most
            extra = rng.integers(0, 2**64, apart, dtype=np.uint64)
            cut = int(rng.integers(0, apart + 1))
            a, b = (np.unique(np.concatenate([both, x])) for x in (extra[:cut], extra[cut:]))
            if 100 * len(both) >= percent * (size + apart) and apart:
                assert np.intersect1d(index.keys(a), index.keys(b)).size


def test_unrelated_sets_hardly_share_keys():
    rng = np.random.default_rng(2)
    index = s.SegmentIndex(80)
    common = rng.integers(0, 2**64, 40, dtype=np.uint64)  # n-grams of phrases that many texts have
    sets = [np.unique(np.concatenate([rng.choice(common, size // 10, replace=False),
                                      rng.integers(0, 2**64, size, dtype=np.uint64)]))
            for size in rng.integers(14, 300, 2000).tolist()]
    _, times = np.unique(np.concatenate([index.keys(grams) for grams in sets]), return_counts=True)
    assert times[times > 1].sum() < len(sets) / 4


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = s.find_similar(docs).collect()
    assert len(rows) == 8 and {(r.doc_id, r.component_id) for r in rows} == {(i, i) for i in (1, 2, 3, None, 5, 6, 7)}
    assert s.one_of_each_group(docs).columns == docs.columns and s.one_of_each_group(docs).count() == 8
    assert s.find_similar(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(WORDS)
    docs = documents(spark, [(3, text), (1, text.upper()), (2, "something else"), (9, text)])
    assert sorted(r.doc_id for r in s.one_of_each_group(docs).collect()) == [1, 2]
