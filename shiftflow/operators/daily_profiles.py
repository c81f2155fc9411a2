"""Daily summaries of landed records that can be merged into a profile of any range of dates.

A summary holds two sketches: one of the shift ids, whose union counts an id once however many
dates it landed on, and one of the break lengths, which gives their quantiles. Records are read
once, when their fetch date is summarised; a date's records may also come in several summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.functions import conform_id, epoch_ms_to_timestamp, utc_date, whole_units
from shiftflow.session import stage
from shiftflow.sources.tables import read_table

ID_SKETCH_BITS = 14  # 2**14 counters: a standard error of 0.8%
MINUTES_SKETCH_SIZE = 1_000  # ranks are off by less than 0.5% in 99 of 100 sketches
WINDOW_DAYS = 28


def summarise_days(landed: DataFrame) -> DataFrame:
    """``(day, ids, minutes, minute_count)``: one summary for each UTC date of ``fetched_at``.

    Ids that are NULL, nil or malformed are left out, and so are breaks without a start or finish.
    """
    broken = F.explode_outer("breaks")  # repeats ids, which their sketch counts once
    rows = landed.where(F.col("fetched_at").isNotNull()).select(
        utc_date("fetched_at").alias("day"), conform_id("id").alias("id"), broken.alias("b"))
    minutes = whole_units(epoch_ms_to_timestamp("b.start"), epoch_ms_to_timestamp("b.finish"), 60)
    return (rows.select("day", "id", minutes.alias("minutes")).groupBy("day")
            .agg(F.hll_sketch_agg("id", ID_SKETCH_BITS).alias("ids"),
                 F.kll_sketch_agg_bigint("minutes", MINUTES_SKETCH_SIZE).alias("minutes"),
                 F.count("minutes").alias("minute_count")))


def _profile() -> list[Column]:
    """Estimates from all summaries of a group."""
    def quantile(q: float) -> Column:
        return F.when(F.sum("minute_count") > 0,
                      F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("minutes"), F.lit(q)))

    return [F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("distinct_ids"),
            quantile(0.5).alias("median_minutes"), quantile(0.9).alias("p90_minutes")]


def range_profile(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: distinct ids and break lengths from ``first`` to ``last``; 0 ids and NULLs if nothing landed."""
    return (summaries.where(F.col("day").between(first, last)).agg(*_profile())
            .withColumn("distinct_ids", F.coalesce("distinct_ids", F.lit(0.0))))


def trailing_profiles(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per summarised date: distinct ids and break lengths of that date and the ``days - 1`` before it."""
    counts_for = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    return (summaries.select(counts_for.alias("profile_date"), "ids", "minutes", "minute_count")
            .join(F.broadcast(summaries.select(F.col("day").alias("profile_date")).distinct()), "profile_date")
            .groupBy("profile_date").agg(*_profile()))


def run_trailing_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Store the summaries of all fetch dates and answer every date's trailing window from them."""
    return trailing_profiles(stage(summarise_days(read_table(spark, base, "shift_feed")), "daily-summaries"))
