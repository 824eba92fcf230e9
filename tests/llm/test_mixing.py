"""Targets against a plain resharing loop, totals near them, and odd rows."""

import random

import pytest

from legwise.llm import mixing as m

from .tables import documents, odd_documents


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * rate for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    return target


def test_mix_meets_its_targets_whatever_the_partitions(spark, monkeypatch):
    rng = random.Random(2)
    texts = ["w " * rng.randint(1, 90) for _ in range(1500)]
    sources = [rng.choice(["a", "b", "c", "B", None] + ["hot"] * 5) for _ in texts]
    docs = documents(spark, texts, source=sources)
    for cell in (4096, 64):  # one cell for each source, and several rounds of cells
        monkeypatch.setattr(m, "CELL_DOCUMENTS", cell)
        rows = m.mix_sources(docs).toPandas()
        again = m.mix_sources(docs.repartition(7)).toPandas()
        key = ["doc_id", "taken"]
        assert rows[key].sort_values("doc_id").values.tolist() == again[key].sort_values("doc_id").values.tolist()
        assert (rows["taken"] <= 2 * rows["size"]).all() and len(rows) == len(texts)
        sizes = rows.groupby("source", dropna=False)["size"].sum()
        want = plain_targets({None if s != s else s: n for s, n in sizes.items()})
        for source, part in rows.groupby("source", dropna=False):
            target = want[None if source != source else source]
            assert part["target"].iloc[0] == pytest.approx(target)
            assert abs(part["taken"].sum() - target) < 60


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert m.mix_sources(docs).count() == 8
    mixed = m.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert m.mix_sources(docs.limit(0)).count() == m.mixed_documents(docs.limit(0)).count() == 0
