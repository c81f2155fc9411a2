"""Reports over the stored tables: daily and monthly rollups, rankings,
length distributions and consistency checks between shifts and their children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftflow import sqltext
from shiftflow.functions import half_up_ratio, month_start, utc_date, whole_units
from shiftflow.operators.costs import child_rollup
from shiftflow.schemas import MONEY_SUM
from shiftflow.sources.tables import Tables, read_tables

def _zero_money():
    return F.lit(0).cast(MONEY_SUM)


def _shifts_with_children(tables: Tables) -> DataFrame:
    """Stored shifts with their per-shift child counts and sums (one row per shift)."""
    return tables.shifts.join(child_rollup(tables), "shift_id", "left")


def daily_shift_summary(tables: Tables) -> DataFrame:
    """Per shift date: shift, break and paid-break counts, recorded and child costs."""
    return (_shifts_with_children(tables)
            .groupBy("shift_date")
            .agg(F.count(F.lit(1)).alias("shifts"),
                 F.coalesce(F.sum("breaks"), F.lit(0)).cast("bigint").alias("breaks"),
                 F.coalesce(F.sum("paid_breaks"), F.lit(0)).cast("bigint").alias("paid_breaks"),
                 F.sum("shift_cost").cast(MONEY_SUM).alias("recorded_cost"),
                 F.coalesce(F.sum("allowance_total"), _zero_money()).cast(MONEY_SUM).alias("allowance_cost"),
                 F.coalesce(F.sum("award_total"), _zero_money()).cast(MONEY_SUM).alias("award_cost")))


def monthly_cost_summary(tables: Tables) -> DataFrame:
    """Per calendar month of shift date: shift counts, recorded and child costs."""
    monthly = (_shifts_with_children(tables)
               .groupBy(month_start("shift_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("shifts"),
                    F.count("shift_cost").alias("shifts_with_cost"),
                    F.sum("shift_cost").cast(MONEY_SUM).alias("total_cost"),
                    F.coalesce(F.sum("allowance_total"), _zero_money()).cast(MONEY_SUM).alias("allowance_cost"),
                    F.coalesce(F.sum("award_total"), _zero_money()).cast(MONEY_SUM).alias("award_cost")))
    return monthly.select("month", "shifts", "shifts_with_cost", "total_cost",
                          half_up_ratio("total_cost", "shifts_with_cost").alias("mean_cost"),
                          "allowance_cost", "award_cost")


def allowance_value_mix(allowances: DataFrame) -> DataFrame:
    """Allowances grouped by value: count, total cost and mean cost."""
    grouped = (allowances.groupBy("allowance_value")
               .agg(F.count(F.lit(1)).alias("allowances"),
                    F.sum("allowance_cost").cast(MONEY_SUM).alias("total_cost")))
    return grouped.select("allowance_value", "allowances", "total_cost",
                          half_up_ratio("total_cost", "allowances").alias("mean_cost"))


def award_date_mismatch(tables: Tables) -> DataFrame:
    """Awards dated differently from their shift, with the signed day offset."""
    return (tables.award_interpretations.select("award_id", "shift_id", "award_date")
            .join(tables.shifts.select("shift_id", "shift_date"), "shift_id", "inner")
            .where(F.col("award_date") != F.col("shift_date"))
            .select("award_id", "shift_id", "award_date", "shift_date",
                    F.datediff("award_date", "shift_date").cast("int").alias("days_off")))


def shift_date_mismatch(shifts: DataFrame) -> DataFrame:
    """Shifts whose date differs from the UTC calendar date of their start."""
    start_date = utc_date("shift_start")
    return (shifts.where(F.col("shift_date") != start_date)
            .select("shift_id", "shift_date", start_date.alias("start_date"),
                    F.datediff("shift_date", start_date).cast("int").alias("days_off")))


def shift_length_distribution(shifts: DataFrame) -> DataFrame:
    """Number of shifts per whole-hour length (negative lengths included)."""
    return (shifts.groupBy(whole_units("shift_start", "shift_finish", 3600).alias("hours"))
            .agg(F.count(F.lit(1)).alias("shifts")))


def paid_break_share_by_month(tables: Tables) -> DataFrame:
    """Per month of the shift date: breaks, paid, unpaid, unknown and the paid share."""
    dated = (tables.breaks.select("shift_id", "is_paid")
             .join(tables.shifts.select("shift_id", "shift_date"), "shift_id", "inner"))
    monthly = (dated.groupBy(month_start("shift_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("breaks"),
                    F.count_if(F.col("is_paid")).alias("paid"),
                    F.count_if(~F.col("is_paid")).alias("unpaid"),
                    F.count_if(F.col("is_paid").isNull()).alias("unknown")))
    return monthly.select(
        "month", "breaks", "paid", "unpaid", "unknown",
        half_up_ratio(F.col("paid"), F.col("paid") + F.col("unpaid"), 4, "decimal(5,4)")
        .alias("paid_share"))


def top_cost_shifts(shifts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most costly shifts by recorded cost (ties by id).

    ``orderBy(...).limit(k)`` plans as a top-k: each task keeps its own best
    ``k`` rows and only those are merged, so nothing is fully sorted.
    """
    top = (shifts.where(F.col("shift_cost").isNotNull())
           .orderBy(F.col("shift_cost").desc(), F.col("shift_id").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("shift_cost").desc(), F.col("shift_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "shift_id", "shift_date", "shift_cost")


def top_cost_shifts_per_month(shifts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most costly shifts of every month of shift date.

    A ``row_number`` filter over a month window: Spark inserts a partial
    per-task group limit before the shuffle, so a busy month sends at most ``k``
    rows per task.
    """
    month = month_start("shift_date")
    w = Window.partitionBy("month").orderBy(F.col("shift_cost").desc(), F.col("shift_id").asc())
    ranked = (shifts.where(F.col("shift_cost").isNotNull())
              .select(month.alias("month"), "shift_id", "shift_date", "shift_cost")
              .withColumn("rank", F.row_number().over(w)))
    return (ranked.where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"),
                    "shift_id", "shift_date", "shift_cost"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_break_minutes_quantiles(breaks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of whole-minute break lengths (mergeable sketch).

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of about ``n / accuracy``; no rows when there are no breaks.
    """
    minutes = whole_units("break_start", "break_finish", 60)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    sketch = breaks.agg(F.percentile_approx(minutes, qs, accuracy).alias("values"))
    return (sketch.where(F.col("values").isNotNull())
            .select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("minutes"))))
            .select(F.col("q").cast("double").alias("q"), F.col("minutes").cast("bigint").alias("minutes")))


def break_outside_shift(tables: Tables) -> DataFrame:
    """Breaks that end before they start or leave their shift's start and finish."""
    joined = (tables.breaks.select("break_id", "shift_id", "break_start", "break_finish")
              .join(tables.shifts.select("shift_id", "shift_start", "shift_finish"),
                    "shift_id", "inner"))
    negative = F.col("break_finish") < F.col("break_start")
    outside = ((F.col("break_start") < F.col("shift_start"))
               | (F.col("break_finish") > F.col("shift_finish")))
    return (joined.where(negative | outside)
            .select("break_id", "shift_id",
                    F.when(negative, "negative").otherwise("outside").alias("problem")))


def _ranks_in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rank of every data row, and the data rows before every query row, in one order.

    ``rows`` has a boolean ``_data`` column; data rows get ``_before`` = their
    0-based rank among data rows, query rows get ``_before`` = the number of data
    rows ordered before them. One range-partitioned sort; right after it each
    row records its partition and place in it, and the result is staged.
    Per-partition counts (one row per partition) give the offsets, and a
    window within each partition the rest.
    """
    from shiftflow.session import stage
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = (stage(ordered, "ranks")
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_d", F.col("_data").cast("bigint")))
    per_part = tagged.groupBy("_part").agg(F.sum("_d").alias("_n"))
    # One row per partition: a single ordered window over it is tiny.
    offsets = per_part.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                              .alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn("_before", F.col("_offset") + F.coalesce(F.sum("_d").over(within), F.lit(0)))
            .drop("_mid", "_part", "_d", "_offset"))


def overlapping_breaks(breaks: DataFrame) -> DataFrame:
    """Pairs of breaks of one shift whose times overlap, with the overlap in ms.

    Ordered by ``(shift_id, start, break_id)``, the breaks that overlap ``a`` and
    start no earlier are exactly those whose start lies in ``[a.start, a.finish)``:
    a run of consecutive ranks right after ``a``. One sort ranks every break and
    places a query row at ``(shift_id, a.finish)`` to find where that run ends;
    each break then lists exactly its partners' ranks, which a join on the
    (unique) rank turns into pairs. Nothing compares breaks that do not overlap,
    and no shift's breaks are gathered into one task.
    """
    valid = (breaks.where(F.col("break_finish") > F.col("break_start"))
             .select("shift_id", "break_id",
                     F.unix_micros("break_start").alias("s"), F.unix_micros("break_finish").alias("f")))
    data = valid.select("shift_id", F.col("s").alias("_key"), F.lit(1).alias("_kind"), "break_id",
                        F.lit(True).alias("_data"))
    queries = valid.select("shift_id", F.col("f").alias("_key"), F.lit(0).alias("_kind"), "break_id",
                           F.lit(False).alias("_data"))
    ranked = _ranks_in_order(data.unionByName(queries), ["shift_id", "_key", "_kind", "break_id"])
    rank = ranked.where("_data").select("break_id", F.col("_before").alias("rank"))
    run_end = ranked.where(~F.col("_data")).select("break_id", (F.col("_before") - 1).alias("last"))
    spans = (valid.join(rank, "break_id").join(run_end, "break_id")
             .where(F.col("last") > F.col("rank")))
    partners = spans.select(F.col("break_id").alias("a_id"), F.col("s").alias("sa"),
                            F.col("f").alias("fa"),
                            F.explode(F.sequence(F.col("rank") + 1, F.col("last"))).alias("rank"))
    other = valid.join(rank, "break_id").select("rank", F.col("break_id").alias("b_id"),
                                                F.col("shift_id"), F.col("s").alias("sb"),
                                                F.col("f").alias("fb"))
    pairs = partners.join(other, "rank")
    return pairs.select(
        "shift_id",
        F.least("a_id", "b_id").alias("break_id_a"),
        F.greatest("a_id", "b_id").alias("break_id_b"),
        (F.floor(F.least("fa", "fb") / 1000) - F.floor(F.col("sb") / 1000)).cast("bigint").alias("overlap_ms"))


def shift_break_minutes(tables: Tables) -> DataFrame:
    """Per stored shift: its length and its breaks, in whole minutes.

    ``shift_minutes`` and each break's minutes are counted as the KPIs count
    them (epoch seconds, rounded half away from zero); ``break_share`` is break
    minutes over shift minutes to 4 places, NULL when the shift has no positive
    length. Breaks of shifts that are not stored are ignored.
    """
    minutes = whole_units("break_start", "break_finish", 60)
    per_shift = (tables.breaks.groupBy("shift_id")
                 .agg(F.count(F.lit(1)).alias("breaks"),
                      F.sum(minutes).alias("break_minutes"),
                      F.sum(F.when(F.col("is_paid"), minutes).otherwise(0)).alias("paid_break_minutes")))
    shifts = tables.shifts.select("shift_id", "shift_date",
                                  whole_units("shift_start", "shift_finish", 60).alias("shift_minutes"))
    joined = shifts.join(per_shift, "shift_id", "left").select(
        "shift_id", "shift_date", "shift_minutes",
        F.coalesce("breaks", F.lit(0)).cast("bigint").alias("breaks"),
        F.coalesce("break_minutes", F.lit(0)).cast("bigint").alias("break_minutes"),
        F.coalesce("paid_break_minutes", F.lit(0)).cast("bigint").alias("paid_break_minutes"))
    share = F.when(F.col("shift_minutes") > 0,
                   half_up_ratio("break_minutes", "shift_minutes", 4, "decimal(9,4)"))
    return joined.withColumn("break_share", share)


def run_shift_break_minutes(spark, base: str) -> DataFrame:
    return shift_break_minutes(read_tables(spark, base))


def run_daily_shift_summary(spark, base: str) -> DataFrame:
    return daily_shift_summary(read_tables(spark, base))


def run_monthly_cost_summary(spark, base: str) -> DataFrame:
    return monthly_cost_summary(read_tables(spark, base))


def run_allowance_value_mix(spark, base: str) -> DataFrame:
    return allowance_value_mix(read_tables(spark, base).allowances)


def run_award_date_mismatch(spark, base: str) -> DataFrame:
    return award_date_mismatch(read_tables(spark, base))


def run_shift_date_mismatch(spark, base: str) -> DataFrame:
    return shift_date_mismatch(read_tables(spark, base).shifts)


def run_shift_length_distribution(spark, base: str) -> DataFrame:
    return shift_length_distribution(read_tables(spark, base).shifts)


def run_paid_break_share_by_month(spark, base: str) -> DataFrame:
    return paid_break_share_by_month(read_tables(spark, base))


def run_top_cost_shifts(spark, base: str) -> DataFrame:
    return top_cost_shifts(read_tables(spark, base).shifts)


def run_top_cost_shifts_per_month(spark, base: str) -> DataFrame:
    return top_cost_shifts_per_month(read_tables(spark, base).shifts)


def run_approx_break_minutes_quantiles(spark, base: str) -> DataFrame:
    return approx_break_minutes_quantiles(read_tables(spark, base).breaks)


def run_break_outside_shift(spark, base: str) -> DataFrame:
    return break_outside_shift(read_tables(spark, base))


def run_overlapping_breaks(spark, base: str) -> DataFrame:
    return overlapping_breaks(read_tables(spark, base).breaks)


_CHILD_SUMS = """
     b AS (SELECT shift_id, count(*) AS nb, count(*) FILTER (WHERE is_paid) AS np
           FROM breaks GROUP BY shift_id),
     a AS (SELECT shift_id, sum(allowance_cost) AS ta FROM allowances GROUP BY shift_id),
     w AS (SELECT shift_id, sum(award_cost) AS tw FROM award_interpretations GROUP BY shift_id)"""

DAILY_SHIFT_SUMMARY_SQL = f"""
WITH {_CHILD_SUMS}
SELECT s.shift_date, count(*)::BIGINT AS shifts, coalesce(sum(b.nb), 0)::BIGINT AS breaks,
       coalesce(sum(b.np), 0)::BIGINT AS paid_breaks,
       sum(s.shift_cost)::DECIMAL(23,4) AS recorded_cost,
       coalesce(sum(a.ta), 0)::DECIMAL(23,4) AS allowance_cost,
       coalesce(sum(w.tw), 0)::DECIMAL(23,4) AS award_cost
FROM shifts s LEFT JOIN b USING (shift_id) LEFT JOIN a USING (shift_id) LEFT JOIN w USING (shift_id)
GROUP BY s.shift_date
"""

MONTHLY_COST_SUMMARY_SQL = f"""
WITH {_CHILD_SUMS},
     m AS (SELECT date_trunc('month', s.shift_date)::DATE AS month, count(*) AS shifts,
                  count(s.shift_cost) AS shifts_with_cost, sum(s.shift_cost) AS total_cost,
                  coalesce(sum(a.ta), 0) AS allowance_cost, coalesce(sum(w.tw), 0) AS award_cost
           FROM shifts s LEFT JOIN a USING (shift_id) LEFT JOIN w USING (shift_id)
           GROUP BY 1)
SELECT month, shifts::BIGINT AS shifts, shifts_with_cost::BIGINT AS shifts_with_cost,
       total_cost::DECIMAL(23,4) AS total_cost,
       {sqltext.half_up('(total_cost * 10000)', 4, 'shifts_with_cost', 2, 'DECIMAL(18,2)')} AS mean_cost,
       allowance_cost::DECIMAL(23,4) AS allowance_cost, award_cost::DECIMAL(23,4) AS award_cost
FROM m
"""

ALLOWANCE_VALUE_MIX_SQL = f"""
WITH g AS (SELECT allowance_value, count(*) AS n, sum(allowance_cost) AS total
           FROM allowances GROUP BY allowance_value)
SELECT allowance_value, n::BIGINT AS allowances, total::DECIMAL(23,4) AS total_cost,
       {sqltext.half_up('(total * 10000)', 4, 'n', 2, 'DECIMAL(18,2)')} AS mean_cost
FROM g
"""

AWARD_DATE_MISMATCH_SQL = """
SELECT w.award_id, w.shift_id, w.award_date, s.shift_date,
       date_diff('day', s.shift_date, w.award_date)::INTEGER AS days_off
FROM award_interpretations w JOIN shifts s USING (shift_id)
WHERE w.award_date <> s.shift_date
"""

SHIFT_DATE_MISMATCH_SQL = """
WITH d AS (SELECT shift_id, shift_date,
                  DATE '1970-01-01' + (epoch_ms(shift_start) // 86400000)::INTEGER AS start_date
           FROM shifts)
SELECT shift_id, shift_date, start_date,
       date_diff('day', start_date, shift_date)::INTEGER AS days_off
FROM d WHERE shift_date <> start_date
"""

SHIFT_LENGTH_DISTRIBUTION_SQL = f"""
SELECT {sqltext.whole_units('shift_start', 'shift_finish', 3600)} AS hours, count(*)::BIGINT AS shifts
FROM shifts GROUP BY 1
"""

PAID_BREAK_SHARE_BY_MONTH_SQL = f"""
WITH m AS (SELECT date_trunc('month', s.shift_date)::DATE AS month, count(*) AS breaks,
                  count(*) FILTER (WHERE b.is_paid) AS paid,
                  count(*) FILTER (WHERE NOT b.is_paid) AS unpaid,
                  count(*) FILTER (WHERE b.is_paid IS NULL) AS unknown
           FROM breaks b JOIN shifts s USING (shift_id) GROUP BY 1)
SELECT month, breaks::BIGINT AS breaks, paid::BIGINT AS paid, unpaid::BIGINT AS unpaid,
       unknown::BIGINT AS unknown,
       {sqltext.half_up('paid', 0, '(paid + unpaid)', 4, 'DECIMAL(5,4)')} AS paid_share
FROM m
"""

TOP_COST_SHIFTS_SQL = """
SELECT row_number() OVER (ORDER BY shift_cost DESC, shift_id)::INTEGER AS rank,
       shift_id, shift_date, shift_cost
FROM shifts WHERE shift_cost IS NOT NULL
ORDER BY shift_cost DESC, shift_id LIMIT 100
"""

TOP_COST_SHIFTS_PER_MONTH_SQL = """
WITH r AS (SELECT date_trunc('month', shift_date)::DATE AS month,
                  row_number() OVER (PARTITION BY date_trunc('month', shift_date)
                                     ORDER BY shift_cost DESC, shift_id) AS rank,
                  shift_id, shift_date, shift_cost
           FROM shifts WHERE shift_cost IS NOT NULL)
SELECT month, rank::INTEGER AS rank, shift_id, shift_date, shift_cost FROM r WHERE rank <= 3
"""

BREAK_OUTSIDE_SHIFT_SQL = """
SELECT b.break_id, b.shift_id,
       CASE WHEN b.break_finish < b.break_start THEN 'negative' ELSE 'outside' END AS problem
FROM breaks b JOIN shifts s USING (shift_id)
WHERE b.break_finish < b.break_start OR b.break_start < s.shift_start
   OR b.break_finish > s.shift_finish
"""

OVERLAPPING_BREAKS_SQL = """
WITH v AS (SELECT * FROM breaks WHERE break_finish > break_start)
SELECT a.shift_id, a.break_id AS break_id_a, b.break_id AS break_id_b,
       (epoch_ms(least(a.break_finish, b.break_finish))
        - epoch_ms(greatest(a.break_start, b.break_start)))::BIGINT AS overlap_ms
FROM v a JOIN v b ON a.shift_id = b.shift_id AND a.break_id < b.break_id
 AND a.break_start < b.break_finish AND b.break_start < a.break_finish
"""

SHIFT_BREAK_MINUTES_SQL = f"""
WITH b AS (SELECT shift_id, count(*) AS breaks,
                  sum({sqltext.whole_units('break_start', 'break_finish', 60)}) AS bm,
                  sum(CASE WHEN is_paid THEN {sqltext.whole_units('break_start', 'break_finish', 60)}
                      ELSE 0 END) AS pm
           FROM breaks GROUP BY shift_id),
     s AS (SELECT shift_id, shift_date,
                  {sqltext.whole_units('shift_start', 'shift_finish', 60)} AS shift_minutes FROM shifts)
SELECT s.shift_id, s.shift_date, s.shift_minutes, coalesce(b.breaks, 0)::BIGINT AS breaks,
       coalesce(b.bm, 0)::BIGINT AS break_minutes, coalesce(b.pm, 0)::BIGINT AS paid_break_minutes,
       CASE WHEN s.shift_minutes > 0 THEN
            {sqltext.half_up('coalesce(b.bm, 0)', 0, 's.shift_minutes', 4, 'DECIMAL(9,4)')} END
       AS break_share
FROM s LEFT JOIN b USING (shift_id)
"""
