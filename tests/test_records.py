"""Landed records: normalization, versions, id conforming and validation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shiftflow import schemas
from shiftflow.operators.normalize import latest_versions, nest, normalize
from tests.builders import UTC, allowance, award, brk, shift, tables
from tests.helpers import assert_same_rows

U1 = "6f1c7a1e-2b3c-4d5e-8f90-a1b2c3d4e5f6"   # ids below are made up for the tests
U2 = "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d"
U3 = "11111111-2222-4333-8444-555555555555"
NIL = schemas.NIL_ID
T0 = dt.datetime(2026, 1, 2, tzinfo=UTC)


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED)


def rec(rid, date="2026-01-01", start=1767254400000, finish=1767283200000, breaks=(),
        allowances=(), awards=(), page_start=0, fetched=T0):
    return (rid, date, start, finish,
            None if breaks is None else list(breaks),
            None if allowances is None else list(allowances),
            None if awards is None else list(awards), page_start, fetched)


def test_children_of_empty_null_arrays(spark):
    df = landed(spark, [rec(U1, breaks=None, allowances=[], awards=None)])
    t = normalize(df)
    assert t.shifts.count() == 1
    assert t.breaks.count() == t.allowances.count() == t.award_interpretations.count() == 0


def test_record_cost_rule(spark):
    a = [("x1", 1.0, Decimal("10")), ("x2", 1.0, None)]
    w = [("y1", "2026-01-01", 1.0, Decimal("5"))]
    df = landed(spark, [rec(U1, allowances=a, awards=w),
                        rec(U2, allowances=[("x3", 1.0, None)], awards=w),
                        rec(U3, allowances=a, awards=None)])
    got = {r.shift_id: r.shift_cost for r in normalize(df).shifts.collect()}
    assert got == {U1: Decimal("15"), U2: None, U3: None}


def test_dates_and_exact_times(spark):
    df = landed(spark, [rec(U1, date="2021-02-30", start=1100000000001, finish=None),
                        rec(U2, date="2026/03/04"), rec(U3, date="2026-03-04")])
    rows = {r.shift_id: r for r in normalize(df).shifts.collect()}
    assert rows[U1].shift_date is None and rows[U2].shift_date is None
    assert rows[U3].shift_date == dt.date(2026, 3, 4)
    assert rows[U1].shift_finish is None
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        back = normalize(df).shifts.where(F.col("shift_id") == U1).select(
            F.unix_millis("shift_start")).first()[0]
        assert back == 1100000000001
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_versions(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [rec(U1), rec(U1),                           # a file landed twice
            rec(U1.upper(), start=1, fetched=later),    # newer version, other case
            rec(" " + U2, fetched=later), rec(U2),      # padded id is another key
            rec(NIL), rec(NIL, start=5), rec(None), rec(None),
            rec(U3, start=1, fetched=later), rec(U3, start=2, fetched=later)]
    got = latest_versions(landed(spark, rows)).collect()
    ids = sorted(((r.id or ""), r.start) for r in got)
    assert ids == sorted([(U1.upper(), 1), (" " + U2, 1767254400000), (U2, 1767254400000),
                          (NIL, 1767254400000), (NIL, 5), ("", 1767254400000),
                          (U3, 1), (U3, 2)])


def test_nest_then_normalize_round_trip(spark):
    day = dt.date(2025, 5, 6)
    t = tables(spark, [shift(U1, day, 1000.5, 5000, 3), shift(U2, day, 10, 20)],
               [brk("b2", U1, 1100, 1200, None), brk("b1", U1, 1300, 1400, True)],
               [allowance("a1", U1, "1.5")], [award("w1", U1, day, "2.25")])
    records = nest(t).select("*", F.lit(0).cast("bigint").alias("page_start"),
                             F.current_timestamp().alias("fetched_at"))
    assert [r.breaks for r in nest(t).where(F.col("id") == U2).collect()] == [[]]
    back = normalize(records)
    assert_same_rows(back.shifts.drop("shift_cost").collect(), t.shifts.drop("shift_cost").collect())
    for name in ("breaks", "allowances", "award_interpretations"):
        assert_same_rows(back.get(name).collect(), t.get(name).collect(), name)


def test_distinct_ids_by_day_are_within_five_percent(spark, sf001):
    from shiftflow.functions.columns import conform_id, utc_date
    from shiftflow.operators.landed import approx_distinct_ids_by_day
    from shiftflow.sources.tables import read_table
    landed = read_table(spark, sf001, "shift_feed")
    exact = dict(landed.groupBy(utc_date("fetched_at")).agg(F.count_distinct(conform_id("id"))).collect())
    estimated = dict(approx_distinct_ids_by_day(landed).collect())
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[day] - count) <= 0.05 * count for day, count in exact.items())
