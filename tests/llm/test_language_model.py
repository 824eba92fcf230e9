"""Texts in order score above shuffled ones, gradients are right, odd rows."""

import random

import numpy as np

from legwise.llm import language_model as m

from .tables import WORDS, documents, odd_documents


def test_order_matters(spark):
    rng = random.Random(1)
    texts = [" ".join(WORDS * 3) for _ in range(400)]
    shuffled = [" ".join(rng.sample(WORDS * 3, len(WORDS) * 3)) for _ in range(20)]
    rows = m.score_texts(documents(spark, texts + shuffled)).toPandas()
    assert (rows["n_tokens"] == 3 * len(WORDS)).all()
    usual = rows[rows["doc_id"] < 400]["mean_log_probability"]
    assert usual.min() > rows[rows["doc_id"] >= 400]["mean_log_probability"].max()


def tokens(*numbers):
    return np.array(numbers, m.TOKEN).tobytes()


def test_probabilities_sum_to_one_and_learning_helps():
    n_tokens = 70_000
    network = m.WindowNetwork(*m.huffman_tree(np.arange(1, n_tokens + 1)))
    around, middle = m.windows([tokens(*[3, 9, 69_999, 7] * 50), b"", tokens(5)])
    assert len(middle) == 201 and around[0].tolist() == [0, 0, 9, 69_999]
    every = np.repeat(around[:1], n_tokens, axis=0)
    assert abs(np.exp(network.log_probabilities(every, np.arange(n_tokens)).astype(float)).sum() - 1) < 1e-3
    before = network.log_probabilities(around, middle).mean()
    network.start_learning()
    for _ in range(30):
        network.learn(around, middle)
    assert network.log_probabilities(around, middle).mean() > before + 1


def test_all_words_differ_and_the_vocabulary_grows(spark):
    # Words made up for the test: all end alike, and half of them are frequent.
    often, rare = ([f"{kind}{i}xx" for i in range(500)] for kind in ("often", "rare"))
    vocabulary, _ = m.learn_vocabulary(documents(spark, [" ".join(often)] * 5 + [" ".join(rare)]))
    assert set(vocabulary) == {w.encode() for w in often}
    assert len({vocabulary.tokens(w)[0] for w in often + rare + ["unseenxx"]}) == 1001


def test_every_token_of_every_document_is_learnt_from(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    learn = m.WindowNetwork.learn

    class Counting(m.WindowNetwork):
        def learn(self, around, middle):
            seen.add(len(middle))
            learn(self, around, middle)

    monkeypatch.setattr(m, "WindowNetwork", Counting)
    rows = m.score_texts(documents(spark, [w for w in WORDS for _ in range(3)])).collect()
    assert seen.value == m.ROUNDS * sum(r.n_tokens for r in rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = m.score_texts(docs).collect()
    assert len(rows) == 8 and all((r.mean_log_probability is None) == (r.n_tokens == 0) for r in rows)
    assert m.score_texts(docs.limit(0)).count() == 0
