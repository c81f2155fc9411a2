"""The kept KPI series against a snapshot of the store rebuilt for every day."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

from shiftflow import schemas
from shiftflow.operators.kpis import kpi_snapshot
from shiftflow.plans.kpi_upkeep import _write, continue_series, start_series
from shiftflow.session import scratch_path
from tests.builders import allowance, brk, shift, tables
from tests.helpers import assert_same_rows

UTC = dt.timezone.utc
FIRST = dt.datetime(2026, 3, 2, tzinfo=UTC)


def name(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012d}"


def made_up_record(chosen: random.Random, sid: str, fetched: dt.datetime):
    """A made-up landed record with zero to two breaks and allowances."""
    day = FIRST.date() - dt.timedelta(days=chosen.randint(0, 40))
    start = int(dt.datetime(day.year, day.month, day.day, 8, tzinfo=UTC).timestamp() * 1000)
    breaks = [(name(chosen.randint(1, 10**9)), start, start + chosen.randint(-90, 2_000) * 1_000, chosen.choice([True, False, None]))
              for _ in range(chosen.randint(0, 2))]
    costs = [(name(chosen.randint(1, 10**9)), 1.0, Decimal(chosen.randint(1, 500)) / 10) for _ in range(chosen.randint(0, 2))]
    awards = [(name(5), str(day), 1.0, Decimal("2.5"))]
    return (sid, str(day), start, start + chosen.randint(1, 12) * 3_600_000, breaks, costs, awards, 0, fetched)


def rebuilt(spark, stored, records, deletions, day):
    """The store at the end of ``day``: changes applied one after the other."""
    shifts, breaks, allowances = (list(rows) for rows in stored)
    events = [(r[8], 0, r[0].lower(), r) for r in records] + [(at, 1, sid, None) for sid, at in deletions]
    for at, _, sid, r in sorted(events, key=lambda e: e[:3]):
        if at.date() > day:
            continue
        shifts = [s for s in shifts if s[0] != sid]
        breaks = [b for b in breaks if b[1] != sid]
        allowances = [a for a in allowances if a[1] != sid]
        if r:
            cost = sum(a[2] for a in r[5]) + Decimal("2.5") if r[5] else None
            shifts.append(shift(sid, dt.date.fromisoformat(r[1]), r[2] / 1000, r[3] / 1000, cost))
            breaks += [brk(b[0], sid, b[1] / 1000, b[2] / 1000, b[3]) for b in r[4]]
            allowances += [allowance(a[0], sid, a[2]) for a in r[5]]
    return tables(spark, shifts, breaks, allowances)


def test_series_equals_snapshots_and_can_be_continued(spark):
    chosen = random.Random(11)
    stored = ([shift(name(k), dt.date(2026, 2, 1 + 3 * k), 0, 3_600 * (k + 1), k or None) for k in range(6)],
              [brk(f"b{k}", name(k % 6), 0, 60 * k, k % 2 == 0) for k in range(9)],
              [allowance(f"a{k}", name(k), 60 + k) for k in range(4)])
    days = [0, 1, 2, 5, 19]
    records = [made_up_record(chosen, name(chosen.randint(0, 9)), FIRST + dt.timedelta(days=day, seconds=k))
               for day in days[:4] for k in range(4)]
    deletions = [(name(k), FIRST + dt.timedelta(days=day, seconds=3)) for k, day in [(0, 0), (3, 1), (7, 2), (5, 5), (77, 19)]]
    at = FIRST + dt.timedelta(days=1, seconds=50)
    ignored = [made_up_record(chosen, name(2), at), made_up_record(chosen, name(2).upper(), at),  # disagree at one time
               (None, *made_up_record(chosen, name(1), at)[1:]), (name(1), "2026-02-30", *made_up_record(chosen, name(1), at)[2:])]
    feed = spark.createDataFrame(records + records[:3] + ignored, schemas.LANDED)
    asked = spark.createDataFrame(deletions, schemas.SHIFT_DELETIONS)
    store, target = tables(spark, *stored), scratch_path(spark, "kept")

    start_series(store, feed, asked, f"{target}/whole")
    series = spark.read.parquet(f"{target}/whole/series").collect()
    expected = []
    for day in days:
        date = (FIRST + dt.timedelta(days=day)).date()
        expected += kpi_snapshot(rebuilt(spark, stored, records, deletions, date), date).collect()
    assert_same_rows(series, expected)

    noon = f"timestamp '{FIRST + dt.timedelta(days=2, seconds=1)}'"  # within a day with changes
    start_series(store, feed.where(f"fetched_at <= {noon}"), asked.where(f"requested_at <= {noon}"), f"{target}/first")
    continue_series(spark, f"{target}/first", feed.where(f"fetched_at > {noon}"), asked.where(f"requested_at > {noon}"),
                    f"{target}/second")
    assert_same_rows(spark.read.parquet(f"{target}/second/series").collect(), series)


def test_no_changes_and_empty_store(spark):
    none, target = spark.createDataFrame([], schemas.LANDED), scratch_path(spark, "kept")
    asked = spark.createDataFrame([(name(1), FIRST)], schemas.SHIFT_DELETIONS)
    start_series(tables(spark), none, asked.limit(0), f"{target}/first")
    assert spark.read.parquet(f"{target}/first/series").count() == 0
    continue_series(spark, f"{target}/first", none, asked, f"{target}/second")
    rows = spark.read.parquet(f"{target}/second/series").collect()
    assert sorted((r["kpi_value"] is None) for r in rows) == [False] + [True] * 5


def test_one_file_is_written_but_its_rows_are_made_by_many_tasks(spark):
    made_in = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    target = scratch_path(spark, "kept")
    _write(spark.range(0, 8, 1, 4).select(made_in("id").alias("task")), spark.range(1), target)
    assert {r["task"] for r in spark.read.parquet(f"{target}/series").collect()} == {0, 1, 2, 3}
    assert len(list(Path(target.removeprefix("file:"), "series").glob("*.parquet"))) == 1
