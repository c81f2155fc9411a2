"""Report operators checked against brute force on small tables."""

import datetime as dt
import random

from shiftflow.operators import reports
from tests.builders import brk, shift, tables


def test_overlapping_breaks_matches_all_pairs(spark):
    rng = random.Random(3)
    base = 1_700_000_000
    b = []
    for i in range(300):
        sid = f"s{rng.randrange(12)}"
        start = base + rng.randrange(0, 20 * 3600)
        length = rng.choice([rng.randrange(60, 3000), rng.randrange(3 * 86400, 6 * 86400), -30, 0])
        ms = rng.randrange(1000) / 1000
        b.append(brk(f"b{i:03d}", sid, start + ms, start + length))
    # Ties: equal starts and finishes, and a break starting exactly where another ends.
    b += [brk("t1", "s99", base, base + 60), brk("t2", "s99", base, base + 60),
          brk("t3", "s99", base + 60, base + 90), brk("t4", "s99", base + 30, base + 61)]
    t = tables(spark, breaks=b)
    got = sorted(tuple(r) for r in reports.overlapping_breaks(t.breaks).collect())
    valid = [x for x in b if x[3] > x[2]]
    want = []
    for x in valid:
        for y in valid:
            if x[1] == y[1] and x[0] < y[0] and x[2] < y[3] and y[2] < x[3]:
                overlap = min(x[3], y[3]) - max(x[2], y[2])
                want.append((x[1], x[0], y[0], round(overlap.total_seconds() * 1000)))
    assert got == sorted(want)


def test_top_cost_shifts_per_month_ties_by_id(spark):
    day = dt.date(2025, 2, 3)
    rows = [shift(f"s{i}", day, 0, 1, c) for i, c in enumerate([5, 9, 9, 1, None])]
    got = [(r.rank, r.shift_id) for r in
           reports.top_cost_shifts_per_month(tables(spark, rows).shifts).orderBy("rank").collect()]
    assert got == [(1, "s1"), (2, "s2"), (3, "s0")]


def test_break_outside_shift(spark):
    s = [shift("s", dt.date(2025, 1, 1), 100, 200)]
    b = [brk("inside", "s", 100, 200), brk("early", "s", 99, 150), brk("neg", "s", 150, 120),
         brk("late", "s", 150, 201), brk("ghost", "x", 0, 1)]
    got = {r.break_id: r.problem for r in reports.break_outside_shift(tables(spark, s, b)).collect()}
    assert got == {"early": "outside", "neg": "negative", "late": "outside"}


def test_quantiles_are_observed_values(spark):
    b = [brk(f"b{i}", "s", 0, 60 * (i % 37)) for i in range(500)]
    rows = reports.approx_break_minutes_quantiles(tables(spark, breaks=b).breaks).collect()
    lengths = sorted(i % 37 for i in range(500))
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        target = -(-r.q * len(lengths) // 1)
        ranks = [k + 1 for k, v in enumerate(lengths) if v == r.minutes]
        assert min(abs(k - target) for k in ranks) <= 0.01 * len(lengths)
    assert reports.approx_break_minutes_quantiles(tables(spark).breaks).count() == 0
