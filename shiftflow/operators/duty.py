"""How many shifts are on duty at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftflow.functions import utc_date
from shiftflow.session import stage
from shiftflow.sources.tables import read_table

_DAY = 86_400_000_000
_MINUTE = 60_000_000


def _floor(micros: str, unit: int) -> F.Column:
    return F.col(micros) - F.pmod(F.col(micros), F.lit(unit).cast("bigint"))


def _changes(shifts: DataFrame, breaks: DataFrame) -> DataFrame:
    """By how much (``n``) the number on duty changes at each instant ``t``."""
    # Of each break, only the part within its shift and not covered by an earlier break.
    inside = (breaks.join(shifts, "shift_id")
              .select("shift_id", "a", "b", "n", F.greatest(F.unix_micros("break_start"), "a").alias("off"),
                      F.least(F.unix_micros("break_finish"), "b").alias("back"))
              .where("back > off"))
    earlier = Window.partitionBy("shift_id", "a", "b").orderBy("off", "back").rowsBetween(Window.unboundedPreceding, -1)
    off_duty = (inside.withColumn("off", F.greatest("off", F.max("back").over(earlier)))
                .where("back > off"))

    def ends(rows, start, finish, sign):
        return rows.select(F.inline(F.array(
            F.struct(F.col(start).alias("t"), (F.col("n") * sign).alias("n")),
            F.struct(F.col(finish).alias("t"), (F.col("n") * -sign).alias("n")))))

    midnights = shifts.select(_floor("a", _DAY).alias("t"), F.lit(0).cast("bigint").alias("n"))
    return (ends(shifts, "a", "b", 1).unionByName(ends(off_duty, "off", "back", -1)).unionByName(midnights)
            .groupBy("t").agg(F.sum("n").alias("n")))


def peak_on_duty(shifts: DataFrame, breaks: DataFrame) -> DataFrame:
    """Per UTC date on which a shift starts: the most shifts on duty at once, and since when.

    A shift is on duty from its start until its finish, except during its breaks. The number on
    duty at an instant is a running total of changes: over the days before, over the minutes
    before on that day, and over the instants of that minute. So no task has to hold more than
    the calendar or one minute, however many shifts a day has.
    """
    worked = (shifts.select("shift_id", F.unix_micros("shift_start").alias("a"), F.unix_micros("shift_finish").alias("b"))
              .where("b > a").groupBy("shift_id", "a", "b").agg(F.count(F.lit(1)).alias("n")))
    changes = stage(_changes(worked, breaks).select("t", "n", _floor("t", _MINUTE).alias("minute"),
                                                    _floor("t", _DAY).alias("day")), "duty-changes")
    before = (Window.unboundedPreceding, -1)
    minutes = changes.groupBy("day", "minute").agg(F.sum("n").alias("n"))
    days = minutes.groupBy("day").agg(F.sum("n").alias("n"))
    day_level = days.select("day", F.coalesce(F.sum("n").over(Window.orderBy("day").rowsBetween(*before)), F.lit(0))
                            .alias("at_midnight"))
    minute_window = Window.partitionBy("day").orderBy("minute").rowsBetween(*before)
    minute_level = (minutes.withColumn("since_midnight", F.coalesce(F.sum("n").over(minute_window), F.lit(0)))
                    .join(day_level, "day")
                    .select("minute", (F.col("at_midnight") + F.col("since_midnight")).alias("level")))
    within = Window.partitionBy("minute").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = (changes.withColumn("n", F.sum("n").over(within)).join(minute_level, "minute")
             .groupBy("day").agg(F.max(F.struct((F.col("n") + F.col("level")).alias("n"), (-F.col("t")).alias("t")))
                                 .alias("peak")))
    started = worked.groupBy(_floor("a", _DAY).alias("day")).agg(F.sum("n").alias("shifts_started"))
    return started.join(peaks, "day").select(
        utc_date(F.timestamp_micros("day")).alias("work_date"), "shifts_started",
        F.col("peak.n").alias("peak_on_duty"), F.timestamp_micros(-F.col("peak.t")).alias("peak_at"))


def run_peak_on_duty(spark: SparkSession, base: str) -> DataFrame:
    return peak_on_duty(read_table(spark, base, "shifts"), read_table(spark, base, "breaks"))


# Naive form: every instant at which the number may rise, joined with the shifts in progress.
PEAK_ON_DUTY_SQL = """
WITH s AS (SELECT shift_id, epoch_us(shift_start) AS a, epoch_us(shift_finish) AS b
           FROM shifts WHERE shift_finish > shift_start),
k AS (SELECT shift_id, epoch_us(break_start) AS a, epoch_us(break_finish) AS b FROM breaks),
d AS (SELECT a // 86400000000 AS day, count(*) AS shifts_started FROM s GROUP BY 1),
t AS (SELECT a AS t FROM s UNION SELECT b FROM k UNION SELECT day * 86400000000 FROM d),
p AS (SELECT t.t, s.shift_id FROM t JOIN s ON s.a <= t.t AND t.t < s.b),
o AS (SELECT DISTINCT p.t, p.shift_id FROM p JOIN k ON k.shift_id = p.shift_id AND k.a <= p.t AND p.t < k.b),
c AS (SELECT t.t, (SELECT count(*) FROM p WHERE p.t = t.t) - (SELECT count(*) FROM o WHERE o.t = t.t) AS n FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY t // 86400000000 ORDER BY n DESC, t) AS rn FROM c)
SELECT (DATE '1970-01-01' + d.day::INTEGER)::DATE AS work_date, d.shifts_started::BIGINT AS shifts_started,
       r.n::BIGINT AS peak_on_duty, make_timestamp(r.t) AS peak_at
FROM d JOIN r ON r.t // 86400000000 = d.day AND r.rn = 1
"""
