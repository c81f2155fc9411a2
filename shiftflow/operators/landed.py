"""Analytics over landed feed records before they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftflow.functions import conform_id, parse_date, utc_date
from shiftflow.operators.normalize import latest_versions, normalize_shifts
from shiftflow.sources.tables import read_table

MAX_DELAY_DAYS = 7


def feed_late_arrivals(landed: DataFrame, max_delay: int = MAX_DELAY_DAYS) -> DataFrame:
    """Per parsed shift date: distinct landed rows, late ones and the largest delay."""
    rows = landed.dropDuplicates()
    dated = rows.select(parse_date("date").alias("shift_date"),
                        utc_date("fetched_at").alias("fetch_date")).where(F.col("shift_date").isNotNull())
    delay = F.datediff("fetch_date", "shift_date")
    return (dated.groupBy("shift_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(delay > max_delay).alias("late_records"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def approx_distinct_ids_by_day(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC fetch day: HyperLogLog++ estimate of distinct conformed shift ids."""
    return (landed.groupBy(utc_date("fetched_at").alias("fetch_date"))
            .agg(F.approx_count_distinct(conform_id("id"), rsd).cast("double").alias("distinct_ids")))


def feed_store_diff(landed: DataFrame, shifts: DataFrame) -> DataFrame:
    """Current landed versions against stored shifts: 'new', 'same' or 'changed'.

    Versions are the distinct normalized shift rows of the current landed
    records. A version matches when its date, start and finish equal the
    stored row's (NULL never matches); cost and children are not compared.
    """
    versions = (normalize_shifts(latest_versions(landed))
                .distinct()
                .withColumn("shift_id", conform_id("shift_id"))
                .where(F.col("shift_id").isNotNull()))
    stored = shifts.select("shift_id", F.col("shift_date").alias("s_date"),
                           F.col("shift_start").alias("s_start"), F.col("shift_finish").alias("s_finish"),
                           F.lit(True).alias("is_stored"))
    joined = versions.join(stored, "shift_id", "left")
    same = ((F.col("shift_date") == F.col("s_date")) & (F.col("shift_start") == F.col("s_start"))
            & (F.col("shift_finish") == F.col("s_finish")))
    per_id = (joined.groupBy("shift_id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.max(F.coalesce("is_stored", F.lit(False))).alias("is_stored"),
                   F.min(F.coalesce(same, F.lit(False))).alias("all_same")))
    return per_id.select("shift_id", "versions",
                         F.when(~F.col("is_stored"), "new")
                         .when(F.col("all_same"), "same").otherwise("changed").alias("status"))


def run_latest_feed_versions(spark, base: str) -> DataFrame:
    return latest_versions(read_table(spark, base, "shift_feed"))


def run_feed_late_arrivals(spark, base: str) -> DataFrame:
    return feed_late_arrivals(read_table(spark, base, "shift_feed"))


def run_approx_distinct_feed_ids_by_day(spark, base: str) -> DataFrame:
    return approx_distinct_ids_by_day(read_table(spark, base, "shift_feed"))


def run_feed_store_diff(spark, base: str) -> DataFrame:
    return feed_store_diff(read_table(spark, base, "shift_feed"), read_table(spark, base, "shifts"))


def run_normalize_shifts(spark, base: str) -> DataFrame:
    return normalize_shifts(read_table(spark, base, "shift_feed"))


def run_normalize_breaks(spark, base: str) -> DataFrame:
    from shiftflow.operators.normalize import normalize_breaks
    return normalize_breaks(read_table(spark, base, "shift_feed"))


def run_normalize_allowances(spark, base: str) -> DataFrame:
    from shiftflow.operators.normalize import normalize_allowances
    return normalize_allowances(read_table(spark, base, "shift_feed"))


def run_normalize_awards(spark, base: str) -> DataFrame:
    from shiftflow.operators.normalize import normalize_awards
    return normalize_awards(read_table(spark, base, "shift_feed"))


_DEDUP = "SELECT DISTINCT * FROM shift_feed"

LATEST_FEED_VERSIONS_SQL = f"""
WITH d AS ({_DEDUP}),
     k AS (SELECT *, lower(id) AS vkey FROM d),
     m AS (SELECT vkey, max(fetched_at) AS mx FROM k
           WHERE vkey IS NOT NULL AND vkey <> '00000000-0000-0000-0000-000000000000' GROUP BY vkey)
SELECT id, date, start, finish, breaks, allowances, award_interpretations, page_start, fetched_at
FROM k WHERE vkey IS NULL OR vkey = '00000000-0000-0000-0000-000000000000'
   OR fetched_at = (SELECT mx FROM m WHERE m.vkey = k.vkey)
"""

FEED_LATE_ARRIVALS_SQL = f"""
WITH d AS ({_DEDUP}),
     p AS (SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN try_strptime(date, '%Y-%m-%d')::DATE END AS shift_date,
                  (DATE '1970-01-01' + (epoch_ms(fetched_at) // 86400000)::INTEGER) AS fetch_date
           FROM d)
SELECT shift_date, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE date_diff('day', shift_date, fetch_date) > 7)::BIGINT AS late_records,
       max(date_diff('day', shift_date, fetch_date))::INTEGER AS max_delay_days
FROM p WHERE shift_date IS NOT NULL GROUP BY shift_date
"""

NORMALIZE_SHIFTS_SQL = """
WITH c AS (SELECT *, (SELECT sum(x.cost) FROM unnest(allowances) AS t(x)) AS ta,
                  (SELECT sum(x.cost) FROM unnest(award_interpretations) AS t(x)) AS tw
           FROM shift_feed)
SELECT id AS shift_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS shift_date,
       make_timestamptz(start * 1000) AS shift_start, make_timestamptz(finish * 1000) AS shift_finish,
       try_cast(ta + tw AS DECIMAL(13,4)) AS shift_cost
FROM c
"""

NORMALIZE_BREAKS_SQL = """
SELECT b.id AS break_id, f.id AS shift_id, make_timestamptz(b.start * 1000) AS break_start,
       make_timestamptz(b.finish * 1000) AS break_finish, b.paid AS is_paid
FROM shift_feed f, unnest(f.breaks) AS t(b)
"""

NORMALIZE_ALLOWANCES_SQL = """
SELECT a.id AS allowance_id, f.id AS shift_id, a.value AS allowance_value, a.cost AS allowance_cost
FROM shift_feed f, unnest(f.allowances) AS t(a)
"""

NORMALIZE_AWARDS_SQL = """
SELECT w.id AS award_id, f.id AS shift_id,
       CASE WHEN regexp_full_match(w.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(w.date, '%Y-%m-%d')::DATE END AS award_date,
       w.units AS award_units, w.cost AS award_cost
FROM shift_feed f, unnest(f.award_interpretations) AS t(w)
"""

FEED_STORE_DIFF_SQL = f"""
WITH latest AS ({LATEST_FEED_VERSIONS_SQL}),
     n AS (SELECT DISTINCT id AS sent,
                  CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN try_strptime(date, '%Y-%m-%d')::DATE END AS shift_date,
                  make_timestamptz(start * 1000) AS shift_start,
                  make_timestamptz(finish * 1000) AS shift_finish,
                  try_cast((SELECT sum(x.cost) FROM unnest(allowances) AS t(x))
                           + (SELECT sum(x.cost) FROM unnest(award_interpretations) AS t(x))
                           AS DECIMAL(13,4)) AS shift_cost
           FROM latest),
     v AS (SELECT CASE WHEN regexp_full_match(sent, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
                        AND lower(sent) <> '00000000-0000-0000-0000-000000000000'
                       THEN lower(sent) END AS shift_id, shift_date, shift_start, shift_finish
           FROM n)
SELECT v.shift_id, count(*)::BIGINT AS versions,
       CASE WHEN NOT bool_or(s.shift_id IS NOT NULL) THEN 'new'
            WHEN bool_and(coalesce(v.shift_date = s.shift_date AND v.shift_start = s.shift_start
                                   AND v.shift_finish = s.shift_finish, false)) THEN 'same'
            ELSE 'changed' END AS status
FROM v LEFT JOIN shifts s ON s.shift_id = v.shift_id
WHERE v.shift_id IS NOT NULL
GROUP BY v.shift_id
"""
