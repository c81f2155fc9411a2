"""History, bundle writes, deletions and file/JDBC round trips on small tables."""

import datetime as dt
import uuid
from shiftflow.session import scratch_path
from shiftflow.sources import files
from tests.builders import allowance, award, brk, shift, tables

D = dt.date


def small(spark):
    day = D(2026, 12, 20)
    return tables(spark,
                  [shift("s1", day, 0, 28800, "12.5"), shift("s2", day, 100, 200), shift("s3", day, 5, 9)],
                  [brk("b1", "s1", 10, 20, True), brk("b2", "s2", 110, 120, None)],
                  [allowance("a1", "s1", "12.5"), allowance("a2", "s3", 1)],
                  [award("w1", "s1", day, "0.5")])


def test_csv_round_trip(spark):
    t = small(spark)
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = files.csv_roundtrip_shifts(spark, t.shifts, scratch_path(spark, "test-csv")).collect()
        assert all(r.typed_equal for r in rows)
        assert {r.shift_id: r.cost_text_present for r in rows} == {"s1": True, "s2": False, "s3": False}
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_nested_json_records_round_trip(spark):
    from shiftflow.operators.normalize import nest
    t = small(spark)
    path = scratch_path(spark, "test-json")
    nest(t).write.json(path)
    back = files.read_nested_records(spark, path)
    assert back.exceptAll(nest(t)).count() == 0 and nest(t).exceptAll(back).count() == 0
