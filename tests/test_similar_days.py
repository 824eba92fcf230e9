"""The nearest days equal those of comparing every pair, with gaps, ties and very small blocks."""

import datetime as dt
import math
import random

import pytest

from legwise.operators.similar_days import similar_days


def plain_path(closes):
    """closes: {minute: close}"""
    known = {m: c for m, c in closes.items() if c is not None and c > 0 and 560 <= m <= 920}
    if not known:
        return None
    path, last = [], known[min(known)]
    for minute in range(560, 921):
        last = known.get(minute, last)
        path.append(last)
    return [(c / path[0] - 1) * 100 for c in path]


@pytest.mark.parametrize("block_days", [3, 256])
def test_equals_comparing_every_pair(spark, block_days):
    dice = random.Random(4)
    days = {}
    for book in (1, 2):
        for day in range(14):
            level, drift = 100.0, dice.choice([-0.02, 0, 0.02])
            closes = {}
            for minute in range(555, 925, dice.choice([1, 7])):
                level += drift + dice.uniform(-0.05, 0.05)
                closes[minute] = dice.choice([level] * 9 + [None, 0.0])
            days[book, dt.date(2024, 1, 1 + day)] = closes
    # Two copies of a day on other dates, and a day without any close in the session.
    days[2, dt.date(2024, 2, 1)] = days[1, dt.date(2024, 2, 2)] = days[1, dt.date(2024, 1, 3)]
    days[1, dt.date(2024, 2, 3)] = {930: 100.0, 600: None}
    rows = [(b, d, f"{m // 60:02d}:{m % 60:02d}", c) for (b, d), closes in days.items() for m, c in closes.items()]
    table = spark.createDataFrame(rows, "book_id long, trade_date date, bar_minute string, underlying_close double")

    paths = {k: p for k, closes in days.items() if (p := plain_path(closes))}
    want = {}
    for key, path in paths.items():
        apart = sorted((round(math.sqrt(sum((x - y) ** 2 for x, y in zip(path, p)) / 361), 9), *other)
                       for other, p in paths.items() if other != key)
        want |= {(*key, rank): (b, d, distance) for rank, (distance, b, d) in enumerate(apart[:5], 1)}
    got = {(r[0], r[1], r[2]): (r[3], r[4], round(r[5], 9)) for r in similar_days(table, block_days=block_days).collect()}
    assert got == want
    assert similar_days(table.limit(0)).count() == 0
