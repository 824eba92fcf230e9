"""Confidence limits against the exact distribution over all resamples, and equal reruns."""

from itertools import product

import numpy as np

from legwise.operators.confidence import BLOCK_DAYS, confidence_limits


def test_limits_hold_for_all_possible_resamples():
    cents = np.array([300, -200, 150, -900, 400, 100, -50, 700, -300, 250, 80, -120, 60])
    days = len(cents)
    totals, drawdowns = [], []
    for starts in product(range(days), repeat=-(-days // BLOCK_DAYS)):
        drawn = [cents[(s + i) % days] for s in starts for i in range(BLOCK_DAYS)][:days]
        nav = 100 + np.cumsum(drawn) / 100 / 1000 * 100
        peak = np.maximum.accumulate(nav)
        totals.append(sum(drawn))
        drawdowns.append(((nav - peak) / peak * 100).min())
    limits = confidence_limits(cents, 1000.0, 100.0)
    for found, low, high in [(np.array(totals), *limits[:2]), (np.array(drawdowns), *limits[2:])]:
        assert (found <= low + 1e-9).mean() >= 0.015 and (found < low - 1e-9).mean() <= 0.035
        assert (found >= high - 1e-9).mean() >= 0.015 and (found > high + 1e-9).mean() <= 0.035
    assert confidence_limits(cents, 1000.0, 100.0) == limits


def test_a_single_day_has_no_luck():
    assert confidence_limits(np.array([-500]), 1000.0, 100.0) == [-500, -500, 0, 0]
