"""The six KPIs, their dated snapshot, and the per-row figures behind them.

KPI names and meanings:

* ``mean_break_length_in_minutes``: mean over breaks of the length in whole
  minutes (each break rounded first).
* ``total_number_of_paid_breaks``: breaks whose ``is_paid`` is true.
* ``mean_shift_cost``: mean of the non-NULL recorded shift costs.
* ``max_break_free_shift_period_in_days``: largest day gap between consecutive
  break rows ordered by their shift's date.
* ``min_shift_length_in_hours``: shortest shift in whole hours.
* ``max_allowance_cost_14d``: largest single allowance on shifts dated no more
  than ``days`` before ``as_of`` (later dates included).

Every KPI comes from a one-row aggregate; the snapshot turns each into its rows and
stacks them.
Values are rounded half away from zero with exact decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftflow import sqltext
from shiftflow.functions import half_up_ratio, whole_units
from shiftflow.schemas import KPI_NAMES, KPI_VALUE, MONEY
from shiftflow.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2027, 1, 1)
DEFAULT_DAYS = 14


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def break_minutes(breaks: DataFrame) -> DataFrame:
    """Each break's length in whole minutes, as the mean-break KPI counts it."""
    return breaks.select("break_id",
                         whole_units("break_start", "break_finish", 60).alias("minutes"))


def shift_hours(shifts: DataFrame) -> DataFrame:
    """Each shift's length in whole hours, as the shortest-shift KPI counts it."""
    return shifts.select("shift_id",
                         whole_units("shift_start", "shift_finish", 3600).alias("hours"))


def _break_figures(breaks: DataFrame) -> DataFrame:
    """One row: exact minute sum, break count and paid count (one scan of breaks)."""
    minutes = whole_units("break_start", "break_finish", 60)
    return breaks.agg(F.sum(minutes).alias("minute_sum"),
                      F.count(minutes).alias("break_count"),
                      F.count_if(F.col("is_paid")).alias("paid_count"))


def _shift_figures(shifts: DataFrame) -> DataFrame:
    """One row: cost sum and count, and the shortest length in hours (one scan)."""
    return shifts.agg(F.sum("shift_cost").alias("cost_sum"),
                      F.count("shift_cost").alias("cost_count"),
                      F.min(whole_units("shift_start", "shift_finish", 3600)).alias("min_hours"))


def mean_break_minutes(breaks: DataFrame) -> DataFrame:
    return _break_figures(breaks).select(
        half_up_ratio("minute_sum", "break_count").alias("mean_break_length_in_minutes"))


def paid_break_count(breaks: DataFrame) -> DataFrame:
    return breaks.agg(F.count_if(F.col("is_paid")).cast("bigint")
                      .alias("total_number_of_paid_breaks"))


def paid_breaks(breaks: DataFrame) -> DataFrame:
    """Breaks whose ``is_paid`` is true; false and NULL drop out (pushed to the scan)."""
    return breaks.where(F.col("is_paid") == F.lit(True))


def mean_shift_cost(shifts: DataFrame) -> DataFrame:
    return _shift_figures(shifts).select(
        half_up_ratio("cost_sum", "cost_count").alias("mean_shift_cost"))


def min_shift_hours(shifts: DataFrame) -> DataFrame:
    return shifts.agg(F.min(whole_units("shift_start", "shift_finish", 3600))
                      .cast("bigint").alias("min_shift_length_in_hours"))


def break_shift_dates(breaks: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each break with its shift's date; breaks of unknown shifts drop out."""
    return (breaks.select("break_id", "shift_id")
            .join(shifts.select("shift_id", "shift_date"), "shift_id", "inner")
            .select("break_id", "shift_id", "shift_date"))


def allowance_shift_dates(allowances: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each allowance with its shift's date; allowances of unknown shifts drop out."""
    return (allowances.select("allowance_id", "shift_id", "allowance_cost")
            .join(shifts.select("shift_id", "shift_date"), "shift_id", "inner")
            .select("allowance_id", "shift_id", "allowance_cost", "shift_date"))


def _break_dates(breaks: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per shift date with breaks: how many break rows it has and one break id.

    This is the calendar-sized reduction of the break rows. Partial aggregation
    runs before the shuffle, so even a day holding a large share of all breaks
    costs one row per map task.
    """
    return (break_shift_dates(breaks, shifts)
            .where(F.col("shift_date").isNotNull())
            .groupBy("shift_date")
            .agg(F.count(F.lit(1)).alias("n"), F.min("break_id").alias("first_break_id")))


def _with_next_date(per_date: DataFrame) -> DataFrame:
    # One partition is fine here: the input has one row per calendar date.
    order = Window.orderBy("shift_date")
    return per_date.withColumn("next_date", F.lead("shift_date").over(order))


def max_break_gap_days(breaks: DataFrame, shifts: DataFrame) -> DataFrame:
    """Largest gap in days between consecutive break rows ordered by shift date.

    A date with several breaks contributes a 0 gap; the latest date has no next
    row. NULL with fewer than two breaks.
    """
    dated = _with_next_date(_break_dates(breaks, shifts))
    gap = F.greatest(F.datediff("next_date", "shift_date"),
                     F.when(F.col("n") > 1, F.lit(0)))
    return dated.agg(F.max(gap).cast("int").alias("max_break_free_shift_period_in_days"))


def next_break_date(breaks: DataFrame, shifts: DataFrame) -> DataFrame:
    """For each break row in date order, the next row's date and the gap in days.

    A date with ``n`` breaks gives ``n - 1`` rows ``(d, d, 0)`` and one row to the
    next later date (NULLs for the latest date). Rows are produced from the break
    rows themselves, joined to the calendar-sized next-date table, so output is
    spread over the break scan's tasks instead of one window partition.
    """
    per_date = _with_next_date(_break_dates(breaks, shifts))
    calendar = per_date.select("shift_date", "first_break_id", "next_date")
    rows = break_shift_dates(breaks, shifts).where(F.col("shift_date").isNotNull())
    joined = rows.join(calendar, "shift_date", "inner")
    carries_next = F.col("break_id") == F.col("first_break_id")
    next_date = F.when(carries_next, F.col("next_date")).otherwise(F.col("shift_date"))
    return joined.select(
        "shift_date",
        next_date.alias("next_date"),
        F.datediff(next_date, F.col("shift_date")).cast("int").alias("gap_days"))


def break_free_runs(breaks: DataFrame, shifts: DataFrame) -> DataFrame:
    """Runs of consecutive days without a break, between the first and last break date."""
    dated = _with_next_date(_break_dates(breaks, shifts).select("shift_date"))
    return (dated.where(F.datediff("next_date", "shift_date") >= 2)
            .select(F.date_add("shift_date", 1).alias("run_start"),
                    F.date_sub("next_date", 1).alias("run_end"),
                    (F.datediff("next_date", "shift_date") - 1).cast("int").alias("days")))


def recent_shifts(shifts: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                  days: int = DEFAULT_DAYS) -> DataFrame:
    """Shifts dated at most ``days`` before ``as_of``, or later.

    The bound is a literal date compared with the bare column, so it reaches the
    Parquet scan as a pushed filter.
    """
    cutoff = _as_date(as_of) - dt.timedelta(days=days)
    return shifts.where(F.col("shift_date") >= F.lit(cutoff))


def max_recent_allowance(allowances: DataFrame, shifts: DataFrame,
                         as_of: dt.date | str = DEFAULT_AS_OF,
                         days: int = DEFAULT_DAYS) -> DataFrame:
    """Largest single allowance cost on recent shifts (a semi join, no duplication)."""
    recent = recent_shifts(shifts.select("shift_id", "shift_date"), as_of, days)
    return (allowances.select("shift_id", "allowance_cost")
            .join(recent.select("shift_id"), "shift_id", "left_semi")
            .agg(F.max("allowance_cost").cast(MONEY).alias("max_allowance_cost_14d")))


def _kpi_rows(figures: DataFrame, as_of: dt.date, values: dict[int, F.Column]) -> DataFrame:
    """One row per KPI, by its place in ``KPI_NAMES``, from a single row of figures."""
    return figures.select(F.inline(F.array(*[
        F.struct(F.lit(KPI_NAMES[place]).alias("kpi_name"), F.lit(as_of).alias("kpi_date"),
                 value.cast(KPI_VALUE).alias("kpi_value"), F.lit(place).alias("kpi_order"))
        for place, value in values.items()])))


def kpi_snapshot(tables: Tables, as_of: dt.date | str = DEFAULT_AS_OF,
                 days: int = DEFAULT_DAYS, with_order: bool = False) -> DataFrame:
    """Six rows ``(kpi_name, kpi_date, kpi_value)`` for ``as_of``, also on empty tables.

    Break figures and shift figures each come from one scan; NULL marks an
    undefined KPI, and the paid-break count is 0, never NULL.
    """
    as_of = _as_date(as_of)
    parts = [
        _kpi_rows(_break_figures(tables.breaks), as_of, {
            0: half_up_ratio("minute_sum", "break_count"),
            1: F.coalesce("paid_count", F.lit(0))}),
        _kpi_rows(_shift_figures(tables.shifts), as_of, {
            2: half_up_ratio("cost_sum", "cost_count"),
            4: F.col("min_hours")}),
        _kpi_rows(max_break_gap_days(tables.breaks, tables.shifts), as_of, {
            3: F.col("max_break_free_shift_period_in_days")}),
        _kpi_rows(max_recent_allowance(tables.allowances, tables.shifts, as_of, days), as_of, {
            5: F.round("max_allowance_cost_14d", 2)}),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out if with_order else out.drop("kpi_order")


BREAK_MINUTES_PER_BREAK_SQL = f"""
SELECT break_id, {sqltext.whole_units('break_start', 'break_finish', 60)} AS minutes FROM breaks
"""

SHIFT_HOURS_PER_SHIFT_SQL = f"""
SELECT shift_id, {sqltext.whole_units('shift_start', 'shift_finish', 3600)} AS hours FROM shifts
"""

MEAN_BREAK_MINUTES_SQL = f"""
WITH m AS (SELECT {sqltext.whole_units('break_start', 'break_finish', 60)} AS minutes FROM breaks)
SELECT {sqltext.half_up('sum(minutes)', 0, 'count(minutes)', 2, 'DECIMAL(18,2)')}
       AS mean_break_length_in_minutes
FROM m
"""

PAID_BREAK_COUNT_SQL = """
SELECT count(*) FILTER (WHERE is_paid)::BIGINT AS total_number_of_paid_breaks FROM breaks
"""

PAID_BREAKS_SQL = """
SELECT break_id, shift_id, break_start, break_finish, is_paid FROM breaks WHERE is_paid
"""

MEAN_SHIFT_COST_SQL = f"""
SELECT {sqltext.half_up('(sum(shift_cost) * 10000)', 4, 'count(shift_cost)', 2, 'DECIMAL(18,2)')}
       AS mean_shift_cost
FROM shifts
"""

MIN_SHIFT_HOURS_SQL = f"""
SELECT min({sqltext.whole_units('shift_start', 'shift_finish', 3600)})::BIGINT
       AS min_shift_length_in_hours
FROM shifts
"""

BREAK_SHIFT_DATES_SQL = """
SELECT b.break_id, b.shift_id, s.shift_date FROM breaks b JOIN shifts s USING (shift_id)
"""

ALLOWANCE_SHIFT_DATES_SQL = """
SELECT a.allowance_id, a.shift_id, a.allowance_cost, s.shift_date
FROM allowances a JOIN shifts s USING (shift_id)
"""

# Row-level form: every break row with the next row's date in one global order.
MAX_BREAK_GAP_DAYS_SQL = """
WITH d AS (SELECT s.shift_date FROM breaks b JOIN shifts s USING (shift_id)),
     g AS (SELECT shift_date, lead(shift_date) OVER (ORDER BY shift_date) AS next_date FROM d)
SELECT max(date_diff('day', shift_date, next_date))::INTEGER AS max_break_free_shift_period_in_days
FROM g
"""

NEXT_BREAK_DATE_SQL = """
WITH d AS (SELECT s.shift_date FROM breaks b JOIN shifts s USING (shift_id)),
     g AS (SELECT shift_date, lead(shift_date) OVER (ORDER BY shift_date) AS next_date FROM d)
SELECT shift_date, next_date, date_diff('day', shift_date, next_date)::INTEGER AS gap_days FROM g
"""

BREAK_FREE_RUNS_SQL = """
WITH d AS (SELECT DISTINCT s.shift_date FROM breaks b JOIN shifts s USING (shift_id)),
     g AS (SELECT shift_date, lead(shift_date) OVER (ORDER BY shift_date) AS next_date FROM d)
SELECT (shift_date + 1)::DATE AS run_start, (next_date - 1)::DATE AS run_end,
       (date_diff('day', shift_date, next_date) - 1)::INTEGER AS days
FROM g WHERE date_diff('day', shift_date, next_date) >= 2
"""

RECENT_SHIFTS_SQL = """
SELECT * FROM shifts WHERE shift_date >= DATE '2027-01-01' - INTERVAL 14 DAY
"""

MAX_RECENT_ALLOWANCE_SQL = """
SELECT max(a.allowance_cost)::DECIMAL(13,4) AS max_allowance_cost_14d
FROM allowances a
WHERE a.shift_id IN (SELECT shift_id FROM shifts
                     WHERE shift_date >= DATE '2027-01-01' - INTERVAL 14 DAY)
"""

KPI_SNAPSHOT_SQL = f"""
WITH m AS (SELECT {sqltext.whole_units('break_start', 'break_finish', 60)} AS minutes,
                  is_paid FROM breaks),
     d AS (SELECT s.shift_date FROM breaks b JOIN shifts s USING (shift_id)),
     g AS (SELECT shift_date, lead(shift_date) OVER (ORDER BY shift_date) AS next_date FROM d)
SELECT 'mean_break_length_in_minutes' AS kpi_name, DATE '2027-01-01' AS kpi_date,
       {sqltext.half_up('sum(minutes)', 0, 'count(minutes)', 2, 'DECIMAL(18,2)')} AS kpi_value FROM m
UNION ALL
SELECT 'total_number_of_paid_breaks', DATE '2027-01-01',
       (count(*) FILTER (WHERE is_paid))::DECIMAL(18,2) FROM m
UNION ALL
SELECT 'mean_shift_cost', DATE '2027-01-01',
       {sqltext.half_up('(sum(shift_cost) * 10000)', 4, 'count(shift_cost)', 2, 'DECIMAL(18,2)')}
FROM shifts
UNION ALL
SELECT 'max_break_free_shift_period_in_days', DATE '2027-01-01',
       max(date_diff('day', shift_date, next_date))::DECIMAL(18,2) FROM g
UNION ALL
SELECT 'min_shift_length_in_hours', DATE '2027-01-01',
       min({sqltext.whole_units('shift_start', 'shift_finish', 3600)})::DECIMAL(18,2) FROM shifts
UNION ALL
SELECT 'max_allowance_cost_14d', DATE '2027-01-01', round(max(a.allowance_cost), 2)::DECIMAL(18,2)
FROM allowances a
WHERE a.shift_id IN (SELECT shift_id FROM shifts
                     WHERE shift_date >= DATE '2027-01-01' - INTERVAL 14 DAY)
"""


# Runners: read the stored tables under ``base`` and return the result.

def _tables(spark, base):
    from shiftflow.sources.tables import read_tables
    return read_tables(spark, base)


def run_mean_break_minutes(spark, base: str) -> DataFrame:
    return mean_break_minutes(_tables(spark, base).breaks)


def run_paid_break_count(spark, base: str) -> DataFrame:
    return paid_break_count(_tables(spark, base).breaks)


def run_paid_breaks(spark, base: str) -> DataFrame:
    return paid_breaks(_tables(spark, base).breaks)


def run_mean_shift_cost(spark, base: str) -> DataFrame:
    return mean_shift_cost(_tables(spark, base).shifts)


def run_min_shift_hours(spark, base: str) -> DataFrame:
    return min_shift_hours(_tables(spark, base).shifts)


def run_max_break_gap_days(spark, base: str) -> DataFrame:
    t = _tables(spark, base)
    return max_break_gap_days(t.breaks, t.shifts)


def run_max_recent_allowance(spark, base: str) -> DataFrame:
    t = _tables(spark, base)
    return max_recent_allowance(t.allowances, t.shifts)


def run_kpi_snapshot(spark, base: str) -> DataFrame:
    return kpi_snapshot(_tables(spark, base))


def run_break_minutes_per_break(spark, base: str) -> DataFrame:
    return break_minutes(_tables(spark, base).breaks)


def run_shift_hours_per_shift(spark, base: str) -> DataFrame:
    return shift_hours(_tables(spark, base).shifts)


def run_break_shift_dates(spark, base: str) -> DataFrame:
    t = _tables(spark, base)
    return break_shift_dates(t.breaks, t.shifts)


def run_allowance_shift_dates(spark, base: str) -> DataFrame:
    t = _tables(spark, base)
    return allowance_shift_dates(t.allowances, t.shifts)


def run_next_break_date(spark, base: str) -> DataFrame:
    t = _tables(spark, base)
    return next_break_date(t.breaks, t.shifts)


def run_break_free_runs(spark, base: str) -> DataFrame:
    t = _tables(spark, base)
    return break_free_runs(t.breaks, t.shifts)


def run_recent_shifts(spark, base: str) -> DataFrame:
    return recent_shifts(_tables(spark, base).shifts)
