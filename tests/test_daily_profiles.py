"""Profiles from merged daily summaries against exact counts and ranks."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from shiftflow import schemas
from shiftflow.operators.daily_profiles import range_profile, run_trailing_profiles, summarise_days, trailing_profiles

DAY = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def name(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012d}"


def assert_rank(values: list[int], q: float, found):
    """``found`` is one of ``values``, within 1% of the wanted rank."""
    if not values:
        assert found is None
        return
    low, high, wanted = bisect_left(values, found) + 1, bisect_right(values, found), math.ceil(q * len(values))
    assert low <= high
    assert max(low - wanted, wanted - high, 0) <= 0.01 * len(values)


def exact(rows, first, last):
    """Exact id count and sorted minutes of (day, id, minutes) between two dates."""
    inside = [r for r in rows if first <= r[0] <= last]
    return len({r[1] for r in inside if r[1]}), sorted(m for r in inside for m in r[2])


def test_small_windows_are_exact(spark):
    sent = [(0, 1, [10, 20, 30]), (0, 1, [10]), (1, 2, None), (27, 1, [5]), (28, 3, [7, -4]), (60, None, []), (90, 4, [1])]
    records = [(None if sid is None else name(sid).upper(), None, 0, 0,
                None if lengths is None else [(None, 0, m * 60_000, None) for m in lengths] + [(None, None, 5, None)],
                None, None, 0, DAY + dt.timedelta(days=day)) for day, sid, lengths in sent]
    records += [("shift-1", None, 0, 0, None, None, None, 0, DAY), (schemas.NIL_ID, None, 0, 0, None, None, None, 0, DAY)]
    summaries = summarise_days(spark.createDataFrame(records, schemas.LANDED))
    rows = [((DAY + dt.timedelta(days=day)).date(), sid, lengths or []) for day, sid, lengths in sent]
    found = {r["profile_date"]: r for r in trailing_profiles(summaries).collect()}
    assert sorted(found) == sorted({day for day, _, _ in rows})
    for day, r in found.items():
        ids, minutes = exact(rows, day - dt.timedelta(days=27), day)
        assert r["distinct_ids"] == ids
        assert_rank(minutes, 0.5, r["median_minutes"])
        assert_rank(minutes, 0.9, r["p90_minutes"])
    nothing = range_profile(summaries, dt.date(2020, 1, 1), dt.date(2020, 2, 1)).first()
    assert tuple(nothing) == (0.0, None, None)
    assert trailing_profiles(summarise_days(spark.createDataFrame([], schemas.LANDED))).count() == 0


def test_large_windows_stay_within_their_bounds(spark):
    records = spark.range(400_000).select(
        F.concat(F.lit("00000000-0000-4000-8000-"), F.lpad((F.col("id") % 150_000).cast("string"), 12, "0")).alias("id"),
        F.array(F.struct(F.lit(0).cast("long").alias("start"),
                         (F.pmod(F.xxhash64("id"), F.lit(50_000)) * 60_000).alias("finish"))).alias("breaks"),
        F.timestamp_seconds(F.lit(int(DAY.timestamp())) + F.col("id") % 10 * 86_400).alias("fetched_at"))
    minutes = sorted(r[0] for r in records.select(F.col("breaks")[0]["finish"] / 60_000).collect())
    found = range_profile(summarise_days(records), DAY.date(), (DAY + dt.timedelta(days=9)).date()).first()
    assert abs(found["distinct_ids"] - 150_000) <= 0.05 * 150_000
    assert_rank(minutes, 0.5, found["median_minutes"])
    assert_rank(minutes, 0.9, found["p90_minutes"])


def test_profiles_of_the_stored_feed(spark, sf001, duck_sf001):
    rows = duck_sf001.execute("""
        SELECT fetched_at::DATE, CASE WHEN regexp_full_match(id, '[0-9a-fA-F-]{36}') AND id NOT LIKE '00000000-0000-0000%' THEN lower(id) END,
               list_transform(list_filter(coalesce(breaks, []), lambda b: b.start IS NOT NULL AND b.finish IS NOT NULL),
                              lambda b: [b.start, b.finish]) FROM shift_feed""").fetchall()

    def whole_minutes(start, finish):
        seconds = finish // 1000 - start // 1000
        return int(math.copysign((abs(seconds) * 2 + 60) // 120, seconds))

    rows = [(day, sid, [whole_minutes(*b) for b in breaks]) for day, sid, breaks in rows]
    found = run_trailing_profiles(spark, sf001).collect()
    assert {r["profile_date"] for r in found} == {day for day, _, _ in rows}
    for r in found[::20]:
        ids, minutes = exact(rows, r["profile_date"] - dt.timedelta(days=27), r["profile_date"])
        assert abs(r["distinct_ids"] - ids) <= 0.05 * ids
        assert_rank(minutes, 0.5, r["median_minutes"])
        assert_rank(minutes, 0.9, r["p90_minutes"])
