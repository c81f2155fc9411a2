"""Properties of the physical plans, and agreement between equivalent forms."""

import os

import pytest

from shiftflow.operators import costs, kpis, landed, reports
from shiftflow.operators.normalize import latest_versions, normalize
from shiftflow.sources.tables import read_table, read_tables
from tests.helpers import assert_same_rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_normalizing_needs_no_shuffle(spark, base):
    records = read_table(spark, base, "shift_feed")
    for name, df in normalize(records).items():
        assert "Exchange" not in plan_text(df), name


def test_recent_filter_reaches_the_scan(spark, base):
    plan = plan_text(kpis.recent_shifts(read_table(spark, base, "shifts")))
    assert "GreaterThanOrEqual(shift_date,2026-12-18)" in plan
    paid = plan_text(kpis.paid_breaks(read_table(spark, base, "breaks")))
    assert "EqualTo(is_paid,true)" in paid


def test_scans_read_only_needed_columns(spark, base):
    plan = plan_text(kpis.mean_shift_cost(read_table(spark, base, "shifts")))
    assert "ReadSchema: struct<shift_cost:decimal(13,4)>" in plan


def test_snapshot_aggregates_each_table_once(spark, base):
    # The day gap and the recent allowances add a join with the shifts each.
    plan = plan_text(kpis.kpi_snapshot(read_tables(spark, base)))
    assert plan.count("FileScan parquet") <= 6


def test_no_python_in_query_plans(spark, base):
    t = read_tables(spark, base)
    landed_rows = read_table(spark, base, "shift_feed")
    frames = [kpis.kpi_snapshot(t), costs.shift_cost(t), reports.daily_shift_summary(t),
              reports.overlapping_breaks(t.breaks), kpis.next_break_date(t.breaks, t.shifts),
              latest_versions(landed_rows), landed.feed_store_diff(landed_rows, t.shifts)]
    for df in frames:
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_nested_and_flat_costs_agree(spark, base):
    # On records with unique ids, the in-record cost equals the cost from the
    # unnested children grouped and joined back.
    records = latest_versions(read_table(spark, base, "shift_feed"))
    from pyspark.sql import functions as F
    unique = records.groupBy("id").count().where("count = 1").select("id")
    records = records.join(unique, "id", "left_semi").where(F.col("id").isNotNull())
    tables = normalize(records)
    nested = tables.shifts.select("shift_id", "shift_cost")
    flat = costs.shift_cost(tables)
    assert_same_rows(nested.collect(), flat.collect(), "nested vs flat")


def test_equal_records_are_found_where_versions_meet(spark, base):
    # Keyed rows move for the join with their newest time, unkeyed ones to drop repeats, and no row twice.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(latest_versions(read_table(spark, base, "shift_feed")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 4, plan
