"""KPI semantics on small handmade tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shiftflow.operators import costs, kpis
from tests.builders import allowance, award, brk, shift, tables

D = dt.date


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def parity_tables(spark):
    # The five-row example the KPI definitions were first checked on: epoch
    # seconds, dates that disagree with the times, breaks outside their shifts.
    shifts = [shift("1", D(2021, 7, 10), 1626687000, 16318971000, 3),
              shift("2", D(2021, 7, 11), 1631864700, 1631897100, 5),
              shift("3", D(2021, 7, 14), 1652515380, 1652520600, 10)]
    breaks = [brk("1", "1", 1612258200, 1612259100, True),
              brk("2", "1", 1612251900, 1612252500, True),
              brk("3", "3", 1643790600, 1643791800, False)]
    return tables(spark, shifts, breaks)


def test_parity_values(spark):
    t = parity_tables(spark)
    assert one(kpis.min_shift_hours(t.shifts)) == 1
    assert one(kpis.paid_break_count(t.breaks)) == 2
    assert one(kpis.mean_shift_cost(t.shifts)) == Decimal("6.00")
    assert one(kpis.mean_break_minutes(t.breaks)) == Decimal("15.00")
    assert one(kpis.max_break_gap_days(t.breaks, t.shifts)) == 4


def test_paid_count_accepts_text_flags(spark):
    # A flag column read from text without a schema holds strings.
    df = spark.createDataFrame([("True",), ("True",), ("False",), (None,)], "is_paid string")
    assert one(kpis.paid_break_count(df)) == 2


def test_rounding_each_break_first(spark):
    t = tables(spark, breaks=[brk("a", "s", 0, 90), brk("b", "s", 0, 90), brk("c", "s", 0, 150)])
    assert one(kpis.mean_break_minutes(t.breaks)) == Decimal("2.33")
    t = tables(spark, breaks=[brk("a", "s", 0.999, 30.0)])
    assert [r.minutes for r in kpis.break_minutes(t.breaks).collect()] == [1]


def test_whole_hours_half_away_from_zero(spark):
    rows = [shift(f"s{m}", D(2025, 1, 1), 0, m * 60) for m in (89, 90, 150, 390)]
    rows.append(shift("neg", D(2025, 1, 1), 0, -90 * 60))
    hours = {r.shift_id: r.hours for r in kpis.shift_hours(tables(spark, rows).shifts).collect()}
    assert hours == {"s89": 1, "s90": 2, "s150": 3, "s390": 7, "neg": -2}


def test_recent_window_bounds(spark):
    as_of = D(2027, 1, 1)
    rows = [shift(f"d{age}", as_of - dt.timedelta(days=age), 0, 3600) for age in (15, 14, 0, -1)]
    t = tables(spark, rows, allowances=[allowance(f"a{r[0]}", r[0], 10 + i) for i, r in enumerate(rows)])
    kept = {r.shift_id for r in kpis.recent_shifts(t.shifts, as_of).collect()}
    assert kept == {"d14", "d0", "d-1"}
    assert one(kpis.max_recent_allowance(t.allowances, t.shifts, as_of)) == Decimal("13")


def test_break_gap_cases(spark):
    day = D(2025, 3, 10)
    s = [shift("x", day, 0, 3600), shift("y", day + dt.timedelta(days=1), 0, 3600)]
    assert one(kpis.max_break_gap_days(tables(spark, s).breaks, tables(spark, s).shifts)) is None
    t = tables(spark, s, [brk("b1", "x", 0, 60)])
    assert one(kpis.max_break_gap_days(t.breaks, t.shifts)) is None
    t = tables(spark, s, [brk("b1", "x", 0, 60), brk("b2", "x", 100, 160)])
    assert one(kpis.max_break_gap_days(t.breaks, t.shifts)) == 0
    t = tables(spark, s, [brk("b1", "x", 0, 60), brk("b2", "y", 100, 160)])
    assert one(kpis.max_break_gap_days(t.breaks, t.shifts)) == 1
    # A break of a shift that is not stored is ignored.
    t = tables(spark, s, [brk("b1", "x", 0, 60), brk("b9", "ghost", 0, 60)])
    assert one(kpis.max_break_gap_days(t.breaks, t.shifts)) is None


def test_snapshot_on_empty_tables(spark):
    rows = kpis.kpi_snapshot(tables(spark), "2027-01-01").collect()
    values = {r.kpi_name: r.kpi_value for r in rows}
    assert len(rows) == 6
    assert values.pop("total_number_of_paid_breaks") == 0
    assert set(values.values()) == {None}
    assert all(r.kpi_name == r.kpi_name.strip() for r in rows)


def test_large_kpi_value_fits(spark):
    # A million paid breaks must still be storable as a KPI value.
    breaks = spark.range(1_000_000).select(
        F.col("id").cast("string").alias("break_id"), F.lit("s").alias("shift_id"),
        F.timestamp_seconds(F.lit(0)).alias("break_start"),
        F.timestamp_seconds(F.lit(60)).alias("break_finish"), F.lit(True).alias("is_paid"))
    t = tables(spark).replace(breaks=breaks)
    values = {r.kpi_name: r.kpi_value for r in kpis.kpi_snapshot(t).collect()}
    assert values["total_number_of_paid_breaks"] == Decimal("1000000.00")


def test_shift_cost_rule_and_zero_mode(spark):
    day = D(2025, 1, 1)
    s = [shift(n, day, 0, 3600) for n in ("a_only", "w_only", "both", "neither")]
    t = tables(spark, s, allowances=[allowance("a1", "a_only", 10), allowance("a2", "both", 10)],
               awards=[award("w1", "w_only", day, 5), award("w2", "both", day, 5)])
    null_mode = {r.shift_id: r.shift_cost for r in costs.shift_cost(t).collect()}
    zero_mode = {r.shift_id: r.shift_cost for r in costs.shift_cost(t, "zero").collect()}
    assert null_mode == {"a_only": None, "w_only": None, "both": Decimal("15"), "neither": None}
    assert zero_mode == {"a_only": 10, "w_only": 5, "both": 15, "neither": 0}


def test_money_is_exact(spark):
    day = D(2025, 1, 1)
    t = tables(spark, [shift("s", day, 0, 1)], allowances=[allowance("a", "s", "123456789.1234")],
               awards=[award("w", "s", day, "0.0001")])
    assert one(costs.shift_cost(t).select("shift_cost")) == Decimal("123456789.1235")


def test_next_break_date_matches_row_level_definition(spark):
    import random
    rng = random.Random(7)
    base = D(2025, 1, 1)
    s, b = [], []
    for i in range(60):
        day = base + dt.timedelta(days=rng.randrange(0, 40))
        s.append(shift(f"s{i}", day, 0, 3600))
        for j in range(rng.choice([0, 0, 1, 1, 2, 3])):
            b.append(brk(f"b{i}-{j}", f"s{i}", 10, 20))
    t = tables(spark, s, b)
    def key(row):
        return tuple((x is None, x or 0) if not isinstance(x, dt.date) else (False, x.toordinal())
                     for x in row)

    got = sorted(((r.shift_date, r.next_date, r.gap_days)
                  for r in kpis.next_break_date(t.breaks, t.shifts).collect()), key=key)
    by_shift = {r[0]: r[1] for r in s}
    dates = sorted(by_shift[x[1]] for x in b)
    want = sorted(((d, dates[i + 1] if i + 1 < len(dates) else None,
                    (dates[i + 1] - d).days if i + 1 < len(dates) else None)
                   for i, d in enumerate(dates)), key=key)
    assert got == want
    gaps = [w[2] for w in want if w[2] is not None]
    assert one(kpis.max_break_gap_days(t.breaks, t.shifts)) == (max(gaps) if gaps else None)
