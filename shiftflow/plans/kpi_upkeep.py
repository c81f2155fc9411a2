"""The six KPIs kept current while shifts are added, corrected and deleted.

Every shift is reduced to one narrow row of figures (its *state*). A change replaces or removes a
state, so a state counts from one day with changes to another. Sums and counts take a state in on
its first day and back out after its last. A minimum or maximum can't take a value back; there a
state's days are covered by two runs whose length is a power of two, each run keeps its best value,
and a day's value is the best of the runs over it. Only these calendar-sized figures are ever
spread over days, never the shifts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftflow.functions import conform_id, epoch_ms_to_timestamp, half_up_ratio, utc_date, whole_units
from shiftflow.operators.integrity import conform
from shiftflow.operators.kpis import DEFAULT_DAYS
from shiftflow.operators.normalize import normalize_shifts
from shiftflow.plans.kpi_jobs import DAILY_KPIS_SQL
from shiftflow.schemas import KPI_NAMES, KPI_VALUE, NIL_ID
from shiftflow.session import scratch_path, stage
from shiftflow.sources.tables import Tables, read_table, read_tables

STATE = {"dates": "array<struct<shift_date: date, copies: bigint>>", "cost_sum": "decimal(38,4)", "cost_count": "bigint",
         "hours": "bigint", "minute_sum": "bigint", "minute_count": "bigint", "paid_count": "bigint",
         "break_count": "bigint", "allowance": "decimal(13,4)"}
SUMS = ["cost_sum", "cost_count", "minute_sum", "minute_count", "paid_count"]
_CONTENT = ["id", "date", "start", "finish", "breaks", "allowances", "award_interpretations"]


def _as_state(**figures: Column) -> Column:
    return F.struct(*[figures[name].cast(kind).alias(name) for name, kind in STATE.items()])


def stored_states(tables: Tables) -> DataFrame:
    """``(shift_id, state)`` for every shift id that occurs in the stored tables."""
    shifts = (tables.shifts.groupBy("shift_id", "shift_date")
              .agg(F.count(F.lit(1)).alias("copies"), F.sum("shift_cost").alias("cost_sum"),
                   F.count("shift_cost").alias("cost_count"),
                   F.min(whole_units("shift_start", "shift_finish", 3600)).alias("hours"))
              .groupBy("shift_id")
              .agg(F.collect_list(F.struct("shift_date", "copies")).alias("dates"), F.sum("cost_sum").alias("cost_sum"),
                   F.sum("cost_count").alias("cost_count"), F.min("hours").alias("hours")))
    minutes = whole_units("break_start", "break_finish", 60)
    breaks = tables.breaks.groupBy("shift_id").agg(
        F.sum(minutes).alias("minute_sum"), F.count(minutes).alias("minute_count"),
        F.count_if("is_paid").alias("paid_count"), F.count(F.lit(1)).alias("break_count"))
    allowances = tables.allowances.groupBy("shift_id").agg(F.max("allowance_cost").alias("allowance"))
    joined = shifts.join(breaks, "shift_id", "full").join(allowances, "shift_id", "full")
    return joined.select("shift_id", _as_state(**{name: F.col(name) for name in STATE}).alias("state"))


def _record_state() -> Column:
    """State of a landed record whose shift row can be stored, from its own arrays."""
    def kept_break(b):
        return (conform_id(b["id"]).isNotNull() & epoch_ms_to_timestamp(b["start"]).isNotNull()
                & epoch_ms_to_timestamp(b["finish"]).isNotNull())

    def minutes(b):
        return whole_units(epoch_ms_to_timestamp(b["start"]), epoch_ms_to_timestamp(b["finish"]), 60)

    breaks = F.coalesce(F.filter("breaks", kept_break), F.array())
    allowances = F.filter("allowances", lambda a: conform_id(a["id"]).isNotNull() & a["value"].isNotNull()
                          & a["cost"].isNotNull())
    return _as_state(
        dates=F.array(F.struct(F.col("shift_date"), F.lit(1).cast("bigint"))),
        cost_sum=F.col("shift_cost"), cost_count=F.col("shift_cost").isNotNull().cast("bigint"),
        hours=whole_units("shift_start", "shift_finish", 3600),
        minute_sum=F.aggregate(breaks, F.lit(0).cast("bigint"), lambda total, b: total + minutes(b)),
        minute_count=F.size(breaks), paid_count=F.size(F.filter(breaks, lambda b: b["paid"])),
        break_count=F.size(breaks), allowance=F.array_max(F.transform(allowances, lambda a: a["cost"])))


def shift_changes(landed: DataFrame, deletions: DataFrame) -> DataFrame:
    """``(shift_id, changed_at, is_deletion, state)`` from landed records and deletion requests.

    Records whose shift row can't be stored are left out, and so are children that can't. Records
    of one shift fetched at the same time count only if all of them say the same.
    """
    content = F.sha2(F.to_json(F.struct(*_CONTENT), {"ignoreNullFields": "false"}), 256)
    rows = normalize_shifts(landed.withColumn("_content", content), True, ("fetched_at", "breaks", "allowances", "_content"))
    usable = conform("shifts", rows).where(F.col("reason").isNull() & (F.size("missing") == 0))
    records = (usable.select(F.col("row_id").alias("shift_id"), F.col("fetched_at").alias("changed_at"), "_content",
                             _record_state().alias("state"))
               .groupBy("shift_id", "changed_at")
               .agg(F.min("_content").alias("_least"), F.max("_content").alias("_greatest"), F.first("state").alias("state"))
               .where("_least = _greatest").select("shift_id", "changed_at", F.lit(False).alias("is_deletion"), "state"))
    removed = deletions.select("shift_id", F.col("requested_at").alias("changed_at"), F.lit(True).alias("is_deletion"),
                               F.lit(None).cast(records.schema["state"].dataType).alias("state")).distinct()
    return records.unionByName(removed)


def change_days(landed: DataFrame, deletions: DataFrame) -> DataFrame:
    """``(day, place)``: the UTC dates with a fetch or a deletion request, numbered from 1."""
    days = (landed.select(utc_date("fetched_at").alias("day"))
            .unionByName(deletions.select(utc_date("requested_at").alias("day")))
            .where(F.col("day").isNotNull()).distinct())
    # One row for each calendar date, so a single window partition stays small.
    return days.select("day", F.row_number().over(Window.orderBy("day")).alias("place"))


def _spans(states: DataFrame, changes: DataFrame, days: DataFrame, end: int) -> DataFrame:
    """``(shift_id, first, stop, state)``: each state and the places of the days it counts for."""
    last_of_day = (changes.withColumn("day", utc_date("changed_at")).groupBy("shift_id", "day")
                   .agg(F.max_by("state", F.struct("changed_at", "is_deletion")).alias("state"))
                   .join(F.broadcast(days), "day").select("shift_id", "place", "state"))
    every = states.select("shift_id", F.lit(0).alias("place"), "state").unionByName(last_of_day)
    following = F.lead("place").over(Window.partitionBy("shift_id").orderBy("place"))  # a row for each date at most
    return (every.select("shift_id", F.greatest("place", F.lit(1)).alias("first"),
                         F.coalesce(following, F.lit(end)).alias("stop"), "state")
            .where(F.col("state").isNotNull() & (F.col("first") < F.col("stop"))))


def _running_sums(spans: DataFrame, days: DataFrame) -> DataFrame:
    """Per place the sums over all states that count for it."""
    edges = F.explode(F.array(F.struct(F.col("first").alias("place"), F.lit(1).alias("sign")),
                              F.struct(F.col("stop").alias("place"), F.lit(-1).alias("sign"))))
    signed = spans.select(edges.alias("edge"), "state.*").select("edge.*", *SUMS)
    moved = signed.groupBy("place").agg(*[
        F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in SUMS])
    until = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(moved, "place", "left").select(
        "place", *[F.coalesce(F.sum(c).over(until), F.lit(0)).alias(c) for c in SUMS])


def _best_by_place(values: DataFrame, best) -> DataFrame:
    """Per place the ``best`` (``F.min`` or ``F.max``) ``value`` among spans ``(first, stop, value)`` over it."""
    level = F.floor(F.log2(F.col("stop") - F.col("first"))).cast("int")
    width = F.expr("shiftleft(1, level)")
    runs = (values.withColumn("level", level)
            .select("level", "value", F.explode(F.array(F.col("first"), F.col("stop") - width)).alias("start"))
            .groupBy("level", "start").agg(best("value").alias("value")))
    return (runs.select(F.explode(F.sequence("start", F.col("start") + width - 1)).alias("place"), "value")
            .groupBy("place").agg(best("value").alias("value")))


def _break_gaps(spans: DataFrame, end: int) -> DataFrame:
    """Per place the largest gap in days between consecutive breaks by their shifts' dates."""
    dated = (spans.where("state.break_count > 0")
             .select("first", "stop", F.col("state.break_count").alias("n"), F.inline("state.dates"))
             .where(F.col("shift_date").isNotNull()).withColumn("n", F.col("n") * F.col("copies")))
    edges = F.explode(F.array(F.struct(F.col("first").alias("place"), F.col("n").alias("n")),
                              F.struct(F.col("stop").alias("place"), (-F.col("n")).alias("n"))))
    moved = (dated.select("shift_date", edges.alias("edge")).groupBy("shift_date", "edge.place")
             .agg(F.sum("edge.n").alias("n")))
    by_date = Window.partitionBy("shift_date").orderBy("place")
    counted = moved.select("shift_date", "place", F.sum("n").over(by_date).alias("n"),
                           F.coalesce(F.lead("place").over(by_date), F.lit(end)).alias("stop"))
    present = (counted.where((F.col("n") > 0) & (F.col("place") < F.col("stop")))
               .select("shift_date", "n", F.explode(F.sequence("place", F.col("stop") - 1)).alias("place")))
    following = F.lead("shift_date").over(Window.partitionBy("place").orderBy("shift_date"))
    gap = F.greatest(F.datediff(following, "shift_date"), F.when(F.col("n") > 1, F.lit(0)))
    return present.select("place", gap.alias("gap")).groupBy("place").agg(F.max("gap").alias("value"))


def _recent_allowances(spans: DataFrame, days: DataFrame, recent_days: int) -> DataFrame:
    """Per place the largest allowance on shifts dated at most ``recent_days`` before its day, or later."""
    dated = (spans.where("state.allowance is not null")
             .select("first", "stop", F.col("state.allowance").alias("value"), F.inline("state.dates"))
             .groupBy("first", "stop", "shift_date").agg(F.max("value").alias("value")))
    # A shift date's allowances count up to the last day with changes within ``recent_days`` of it.
    listed = days.agg(F.sort_array(F.collect_list("day")).alias("listed"))
    last_day = F.date_add("shift_date", recent_days)
    limits = (dated.select("shift_date").where(F.col("shift_date").isNotNull()).distinct().join(F.broadcast(listed))
              .select("shift_date", (F.size(F.filter("listed", lambda day: day <= last_day)) + 1).alias("limit")))
    current = (dated.join(F.broadcast(limits), "shift_date")
               .select("first", F.least("stop", "limit").alias("stop"), "value").where("first < stop"))
    return _best_by_place(current, F.max)


def keep_kpis(states: DataFrame, landed: DataFrame, deletions: DataFrame,
              recent_days: int = DEFAULT_DAYS) -> tuple[DataFrame, DataFrame]:
    """The KPIs at the end of every day with changes, and the states after all changes.

    ``states`` comes from :func:`stored_states` or from an earlier call; in the second case the
    changes must be later than all earlier ones. The first result has ``kpi_name, kpi_date,
    kpi_value``; undefined KPIs are NULL. Without any change it is empty and the states stay.
    """
    days = stage(change_days(landed, deletions), "change-days")
    end = days.count() + 1
    if end == 1:
        return days.sparkSession.createDataFrame([], "kpi_name string, kpi_date date, kpi_value decimal(18,2)"), states
    spans = stage(_spans(states, shift_changes(landed, deletions), days, end), "state-spans")
    hours = (spans.where("state.hours is not null")
             .groupBy("first", "stop").agg(F.min("state.hours").alias("value")))
    figures = _running_sums(spans, days).join(days, "place")
    for name, values in [("gap", _break_gaps(spans, end)), ("hours", _best_by_place(hours, F.min)),
                         ("recent", _recent_allowances(spans, days, recent_days))]:
        figures = figures.join(values.withColumnRenamed("value", name), "place", "left")
    kpis = [half_up_ratio("minute_sum", "minute_count"), F.col("paid_count"), half_up_ratio("cost_sum", "cost_count"),
            F.col("gap"), F.col("hours"), F.round("recent", 2)]
    series = figures.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("kpi_name"), F.col("day").alias("kpi_date"), value.cast(KPI_VALUE).alias("kpi_value"))
        for name, value in zip(KPI_NAMES, kpis)])))
    return series, spans.where(F.col("stop") == end).select("shift_id", "state")


def start_series(tables: Tables, landed: DataFrame, deletions: DataFrame, target: str) -> None:
    """Write the KPI series of a store's changes, and the states it ends in, to the new folder ``target``."""
    _write(*keep_kpis(stored_states(tables), landed, deletions), target)


def continue_series(spark: SparkSession, source: str, landed: DataFrame, deletions: DataFrame, target: str) -> None:
    """Write the series in ``source``, continued by later changes, to the new folder ``target``.

    Only the changes and one narrow row for each shift are read, not the store. The result equals
    one run over all changes, also when the later ones begin within a day that had some already.
    """
    series, states = keep_kpis(spark.read.parquet(f"{source}/states"), landed, deletions)
    series = stage(series, "kpi-series")
    earlier = spark.read.parquet(f"{source}/series").join(series, ["kpi_name", "kpi_date"], "left_anti")
    _write(earlier.unionByName(series), states, target)


def _write(series: DataFrame, states: DataFrame, target: str) -> None:
    states.write.parquet(f"{target}/states")
    # Only the finished rows, six for each calendar date, meet in one task, not the joins behind them.
    series.repartition(1).write.parquet(f"{target}/series")


def run_kpi_upkeep(spark: SparkSession, base: str) -> DataFrame:
    """Write the series up to the last day of changes, then continue it by that day."""
    landed, deletions = read_table(spark, base, "shift_feed"), read_table(spark, base, "shift_deletions")
    last = change_days(landed, deletions).agg(F.max("day")).first()[0]
    is_late = {name: F.coalesce(utc_date(name) >= F.lit(last), F.lit(False)) for name in ("fetched_at", "requested_at")}
    target = scratch_path(spark, "kpi-upkeep")
    start_series(read_tables(spark, base), landed.where(~is_late["fetched_at"]),
                 deletions.where(~is_late["requested_at"]), f"{target}/first")
    continue_series(spark, f"{target}/first", landed.where(is_late["fetched_at"]),
                    deletions.where(is_late["requested_at"]), f"{target}/second")
    return spark.read.parquet(f"{target}/second/series")


_IS_ID = "regexp_full_match({0}, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}') AND {0} <> '" + NIL_ID + "'"

# Naive form: the store of every day with changes, row by row, then the six KPIs per day.
KPI_UPKEEP_SQL = f"""
WITH f AS (SELECT DISTINCT id, date, start, finish, breaks, allowances, award_interpretations, fetched_at FROM shift_feed),
p AS (SELECT *, lower(id) AS shift_id, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS shift_date,
             (SELECT sum(x.cost) FROM unnest(allowances) AS t(x))
             + (SELECT sum(x.cost) FROM unnest(award_interpretations) AS t(x)) AS cost
      FROM f WHERE {_IS_ID.format('id')}),
v AS (SELECT *, count(*) OVER (PARTITION BY shift_id, fetched_at) AS n FROM p
      WHERE shift_date IS NOT NULL AND start IS NOT NULL AND finish IS NOT NULL
        AND (cost IS NULL OR try_cast(cost AS DECIMAL(13,4)) IS NOT NULL)),
c AS (SELECT shift_id, fetched_at AS moment, 0 AS removes, shift_date, start, finish, cost, breaks, allowances FROM v WHERE n = 1
      UNION ALL SELECT DISTINCT shift_id, requested_at, 1, NULL, NULL, NULL, NULL, NULL, NULL FROM shift_deletions),
w AS (SELECT *, moment::DATE AS since,
             coalesce(lead(moment::DATE) OVER (PARTITION BY shift_id ORDER BY moment, removes), DATE '9999-12-31') AS until FROM c),
days AS (SELECT DISTINCT fetched_at::DATE AS d FROM shift_feed UNION SELECT requested_at::DATE FROM shift_deletions),
u AS (SELECT shift_id, min(since) AS until FROM w GROUP BY shift_id),
old AS (SELECT days.d, k.shift_id FROM (SELECT shift_id FROM shifts UNION SELECT shift_id FROM breaks) k
        LEFT JOIN u USING (shift_id) JOIN days ON u.until IS NULL OR days.d < u.until),
new AS (SELECT days.d, w.* FROM w JOIN days ON days.d >= w.since AND days.d < w.until WHERE removes = 0),
sd AS (SELECT d, shift_date, shift_start, shift_finish, shift_cost FROM old JOIN shifts USING (shift_id)
       UNION ALL SELECT d, shift_date, make_timestamp(start * 1000), make_timestamp(finish * 1000), cost::DECIMAL(13,4) FROM new),
bd AS (SELECT d, shift_date, break_start, break_finish, is_paid
       FROM old JOIN breaks USING (shift_id) LEFT JOIN shifts USING (shift_id)
       UNION ALL SELECT d, shift_date, make_timestamp(b.start * 1000), make_timestamp(b.finish * 1000), b.paid
       FROM (SELECT d, shift_date, unnest(breaks) AS b FROM new)
       WHERE {_IS_ID.format('b.id')} AND b.start IS NOT NULL AND b.finish IS NOT NULL),
ad AS (SELECT d, shift_date, allowance_cost FROM old JOIN shifts USING (shift_id) JOIN allowances USING (shift_id)
       UNION ALL SELECT d, shift_date, a.cost FROM (SELECT d, shift_date, unnest(allowances) AS a FROM new)
       WHERE {_IS_ID.format('a.id')} AND a.value IS NOT NULL AND a.cost IS NOT NULL),
{DAILY_KPIS_SQL}"""
