"""File sources and sinks: nested JSON records and CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftflow.schemas import LANDED, SHIFT_WIRE, SHIFTS
from shiftflow.sources.tables import read_table

# Timestamps go to CSV as UTC instants with an offset, to the microsecond, so
# they read back exactly under any session time zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_nested_records(spark: SparkSession, path: str, landed: bool = False) -> DataFrame:
    """Nested shift records from JSON lines under the fixed wire schema."""
    return spark.read.schema(LANDED if landed else SHIFT_WIRE).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; NULL becomes an empty field. Fails if ``path`` exists."""
    (df.write.mode("errorifexists").option("header", True)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("nullValue", "")
     .csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .schema(schema).csv(path))


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Every column as a string; an empty field reads as NULL."""
    return spark.read.option("header", True).csv(path)


def csv_roundtrip_shifts(spark: SparkSession, shifts: DataFrame, path: str) -> DataFrame:
    """Write shifts as CSV, read back typed and untyped, and compare per shift."""
    write_csv(shifts, path)
    typed = read_csv_typed(spark, path, SHIFTS)
    untyped = read_csv_untyped(spark, path)
    same = (typed.alias("t").join(shifts.alias("s"), "shift_id", "inner")
            .select("shift_id", (F.col("t.shift_date").eqNullSafe(F.col("s.shift_date"))
                                 & F.col("t.shift_start").eqNullSafe(F.col("s.shift_start"))
                                 & F.col("t.shift_finish").eqNullSafe(F.col("s.shift_finish"))
                                 & F.col("t.shift_cost").eqNullSafe(F.col("s.shift_cost"))).alias("typed_equal")))
    text = untyped.select("shift_id", (F.coalesce(F.length("shift_cost"), F.lit(0)) > 0)
                          .alias("cost_text_present"))
    return (shifts.select("shift_id").join(same, "shift_id", "left").join(text, "shift_id", "left")
            .select("shift_id", F.coalesce("typed_equal", F.lit(False)).alias("typed_equal"),
                    F.coalesce("cost_text_present", F.lit(False)).alias("cost_text_present")))


def run_csv_roundtrip_shifts(spark: SparkSession, base: str) -> DataFrame:
    from shiftflow.session import scratch_path
    return csv_roundtrip_shifts(spark, read_table(spark, base, "shifts"), scratch_path(spark, "csv"))


# Every typed row reads back equal; the cost text is present exactly when the cost is.
CSV_ROUNDTRIP_SHIFTS_SQL = """
SELECT shift_id, true AS typed_equal, shift_cost IS NOT NULL AS cost_text_present FROM shifts
"""
