"""The history of landed shifts: every state a shift was in, and what changed after month end.

A shift's state at a fetch time is the set of distinct contents fetched then. A state lasts
until a later fetch brings a different one. States are compared by a digest of their contents
and put in order by one range-partitioned sort, so a shift fetched very often is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.functions import parse_date
from shiftflow.operators.normalize import is_unkeyed, record_cost, version_key
from shiftflow.plans.export import with_positions
from shiftflow.schemas import MONEY
from shiftflow.session import scratch_path, stage
from shiftflow.sources.tables import read_table

CONTENT = ["date", "start", "finish", "breaks", "allowances", "award_interpretations"]
_DAY_MICROS = 86_400_000_000


def _state_digest() -> list[F.Column]:
    """Four numbers that tell one set of distinct contents from another, in any order."""
    digest = F.sha2(F.to_json(F.struct(*CONTENT), {"ignoreNullFields": "false"}), 256)
    return [F.bit_xor(F.conv(F.substring(digest, 1 + 15 * k, 15), 16, 10).cast("bigint")).alias(f"_digest{k}")
            for k in range(4)]


def shift_history(landed: DataFrame) -> DataFrame:
    """One row per state and content of every shift: ``shift_id, version, valid_from, valid_to``.

    ``shift_id`` is the id in lower case; records with a NULL or nil id are left out. ``version``
    numbers a shift's states from 1, and ``valid_to`` is NULL for the current one. The content
    columns follow as they were sent.
    """
    contents = stage(landed.where(~is_unkeyed()).select(version_key().alias("shift_id"), "fetched_at", *CONTENT)
                     .dropDuplicates(), "contents")
    digests = [f"_digest{k}" for k in range(4)]
    states = with_positions(contents.groupBy("shift_id", "fetched_at").agg(*_state_digest()),
                            ["shift_id", "fetched_at"])
    before = states.select((F.col("position") + 1).alias("position"), F.col("shift_id").alias("_id"),
                           F.struct(*digests).alias("_before"))
    changed = F.col("_before").isNull() | (F.col("_id") != F.col("shift_id")) | (F.struct(*digests) != F.col("_before"))
    begun = with_positions(states.join(before, "position", "left").where(changed).select("shift_id", "fetched_at"),
                           ["shift_id", "fetched_at"])
    after = begun.select((F.col("position") - 1).alias("position"), F.col("shift_id").alias("_id"),
                         F.col("fetched_at").alias("_next"))
    first = begun.groupBy("shift_id").agg(F.min("position").alias("_first"))
    spans = (begun.join(after, "position", "left").join(first, "shift_id")
             .select("shift_id", "fetched_at", (F.col("position") - F.col("_first") + 1).cast("int").alias("version"),
                     F.when(F.col("_id") == F.col("shift_id"), F.col("_next")).alias("valid_to")))
    return (contents.join(spans, ["shift_id", "fetched_at"])
            .select("shift_id", "version", F.col("fetched_at").alias("valid_from"), "valid_to", *CONTENT))


def extend_history(history: DataFrame, later: DataFrame) -> DataFrame:
    """``history`` with records fetched after all of its own, as if all had been loaded at once.

    Only the current states of shifts that were fetched again are compared anew.
    """
    is_open = F.col("valid_to").isNull()
    fetched = later.where(~is_unkeyed()).select(version_key().alias("shift_id")).distinct()
    current = history.where(is_open).join(fetched, "shift_id", "left_semi")
    untouched = history.where(is_open).join(fetched, "shift_id", "left_anti")
    last = current.groupBy("shift_id").agg(F.max("version").alias("_last"))
    known = current.select(F.col("shift_id").alias("id"), F.col("valid_from").alias("fetched_at"), *CONTENT)
    renewed = shift_history(known.unionByName(later.select("id", "fetched_at", *CONTENT)))
    version = F.col("version") + F.coalesce(F.col("_last") - 1, F.lit(0))
    return history.where(~is_open).unionByName(untouched).unionByName(
        renewed.join(last, "shift_id", "left").withColumn("version", version.cast("int")).drop("_last"))


def month_close_restatement(history: DataFrame) -> DataFrame:
    """Per month of shift dates: shifts and cost when the month was closed, and now.

    A month closes on the 8th of the next month at 00:00 UTC. ``late_shifts`` counts the shifts
    that are in the month now but were not at its close.
    """
    close = F.unix_date(F.date_add(F.add_months("month", 1), 7)).cast("bigint") * _DAY_MICROS
    rows = (history.withColumn("month", F.trunc(parse_date("date"), "month")).where(F.col("month").isNotNull())
            .select("month", "shift_id", record_cost().try_cast(MONEY).alias("cost"),
                    F.col("valid_to").isNull().alias("now"),
                    ((F.unix_micros("valid_from") < close)
                     & (F.col("valid_to").isNull() | (F.unix_micros("valid_to") >= close))).alias("closed"))
            .where("now or closed"))
    per_shift = rows.groupBy("month", "shift_id").agg(
        F.count_if("closed").alias("n_closed"), F.count_if("now").alias("n_now"),
        F.sum(F.when(F.col("closed"), F.col("cost"))).alias("closed_cost"),
        F.sum(F.when(F.col("now"), F.col("cost"))).alias("current_cost"))

    def total(name):
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(23,4)").alias(name)

    return (per_shift.groupBy("month")
            .agg(F.sum("n_closed").alias("closed_shifts"), F.sum("n_now").alias("current_shifts"),
                 total("closed_cost"), total("current_cost"),
                 F.count_if((F.col("n_now") > 0) & (F.col("n_closed") == 0)).alias("late_shifts"))
            .select("month", "closed_shifts", "current_shifts", "closed_cost", "current_cost",
                    (F.col("current_cost") - F.col("closed_cost")).cast("decimal(24,4)").alias("cost_change"),
                    "late_shifts"))


def run_shift_history(spark: SparkSession, base: str) -> DataFrame:
    """Load all fetches before the last day of fetching, then extend the stored history by that day."""
    landed = read_table(spark, base, "shift_feed")
    latest = landed.agg(F.max(F.unix_micros("fetched_at"))).first()[0] or 0
    is_later = F.unix_micros("fetched_at") > latest - _DAY_MICROS
    target = scratch_path(spark, "shift-history")
    shift_history(landed.where(~is_later)).write.parquet(f"{target}/loaded")
    loaded = spark.read.parquet(f"{target}/loaded")
    extended = extend_history(loaded, landed.where(is_later))
    extended.write.parquet(f"{target}/extended")
    return spark.read.schema(extended.schema).parquet(f"{target}/extended")


def run_month_close_restatement(spark: SparkSession, base: str) -> DataFrame:
    return month_close_restatement(shift_history(read_table(spark, base, "shift_feed")))


SHIFT_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT lower(id) AS shift_id, fetched_at, date, start, finish, breaks, allowances,
                           award_interpretations
           FROM shift_feed WHERE lower(id) <> '00000000-0000-0000-0000-000000000000'),
s AS (SELECT shift_id, fetched_at,
             list_sort(list({'d': date, 's': start, 'f': finish, 'b': breaks, 'a': allowances,
                             'w': award_interpretations}::VARCHAR)) AS state
      FROM k GROUP BY shift_id, fetched_at),
c AS (SELECT *, lag(state) OVER (PARTITION BY shift_id ORDER BY fetched_at) AS before FROM s),
v AS (SELECT shift_id, fetched_at,
             (row_number() OVER (PARTITION BY shift_id ORDER BY fetched_at))::INTEGER AS version,
             lead(fetched_at) OVER (PARTITION BY shift_id ORDER BY fetched_at) AS valid_to
      FROM c WHERE before IS NULL OR state <> before)
SELECT shift_id, version, fetched_at AS valid_from, valid_to, date, start, finish, breaks, allowances,
       award_interpretations
FROM v JOIN k USING (shift_id, fetched_at)
"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH h AS ({SHIFT_HISTORY_SQL}),
d AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_strptime(date, '%Y-%m-%d')::DATE END AS shift_date,
             try_cast((SELECT sum(x.cost) FROM unnest(allowances) AS t(x))
                      + (SELECT sum(x.cost) FROM unnest(award_interpretations) AS t(x)) AS DECIMAL(13,4)) AS cost
      FROM h),
m AS (SELECT *, date_trunc('month', shift_date)::DATE AS month,
             epoch_ms((date_trunc('month', shift_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP) AS close
      FROM d WHERE shift_date IS NOT NULL),
r AS (SELECT *, valid_to IS NULL AS now,
             epoch_ms(valid_from) < close AND (valid_to IS NULL OR epoch_ms(valid_to) >= close) AS closed
      FROM m)
SELECT month, (count(*) FILTER (WHERE closed))::BIGINT AS closed_shifts,
       (count(*) FILTER (WHERE now))::BIGINT AS current_shifts,
       coalesce(sum(cost) FILTER (WHERE closed), 0)::DECIMAL(23,4) AS closed_cost,
       coalesce(sum(cost) FILTER (WHERE now), 0)::DECIMAL(23,4) AS current_cost,
       (coalesce(sum(cost) FILTER (WHERE now), 0) - coalesce(sum(cost) FILTER (WHERE closed), 0))::DECIMAL(24,4)
         AS cost_change,
       (count(DISTINCT shift_id) FILTER (WHERE now AND NOT EXISTS (
          SELECT 1 FROM r q WHERE q.month = r.month AND q.shift_id = r.shift_id AND q.closed)))::BIGINT AS late_shifts
FROM r WHERE now OR closed GROUP BY month
"""
