"""Wire schema of feed records and the definitions of the stored tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(13, 4)
MONEY_SUM = T.DecimalType(23, 4)
KPI_VALUE = T.DecimalType(18, 2)

BREAK_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("finish", T.LongType()),
    T.StructField("paid", T.BooleanType()),
])
ALLOWANCE_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("cost", MONEY),
])
AWARD_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("cost", MONEY),
])
SHIFT_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("finish", T.LongType()),
    T.StructField("breaks", T.ArrayType(BREAK_WIRE)),
    T.StructField("allowances", T.ArrayType(ALLOWANCE_WIRE)),
    T.StructField("award_interpretations", T.ArrayType(AWARD_WIRE)),
])
LINKS_WIRE = T.StructType([
    T.StructField("base", T.StringType()),
    T.StructField("prev", T.StringType()),
    T.StructField("next", T.StringType()),
])
PAGE_WIRE = T.StructType([
    T.StructField("results", T.ArrayType(SHIFT_WIRE)),
    T.StructField("links", LINKS_WIRE),
    T.StructField("start", T.LongType()),
    T.StructField("limit", T.LongType()),
    T.StructField("size", T.LongType()),
])

# Landed feed records: the wire record plus where and when it was fetched.
LANDED = T.StructType(SHIFT_WIRE.fields + [
    T.StructField("page_start", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SHIFTS = T.StructType([
    T.StructField("shift_id", T.StringType()),
    T.StructField("shift_date", T.DateType()),
    T.StructField("shift_start", T.TimestampType()),
    T.StructField("shift_finish", T.TimestampType()),
    T.StructField("shift_cost", MONEY),
])
BREAKS = T.StructType([
    T.StructField("break_id", T.StringType()),
    T.StructField("shift_id", T.StringType()),
    T.StructField("break_start", T.TimestampType()),
    T.StructField("break_finish", T.TimestampType()),
    T.StructField("is_paid", T.BooleanType()),
])
ALLOWANCES = T.StructType([
    T.StructField("allowance_id", T.StringType()),
    T.StructField("shift_id", T.StringType()),
    T.StructField("allowance_value", T.DoubleType()),
    T.StructField("allowance_cost", MONEY),
])
AWARDS = T.StructType([
    T.StructField("award_id", T.StringType()),
    T.StructField("shift_id", T.StringType()),
    T.StructField("award_date", T.DateType()),
    T.StructField("award_units", T.DoubleType()),
    T.StructField("award_cost", MONEY),
])
KPI_HISTORY = T.StructType([
    T.StructField("kpi_id", T.IntegerType()),
    T.StructField("kpi_name", T.StringType()),
    T.StructField("kpi_date", T.DateType()),
    T.StructField("kpi_value", KPI_VALUE),
])
SHIFT_DELETIONS = T.StructType([
    T.StructField("shift_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed_base", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Stored tables: schema, own key column and the columns a stored row must have.
STORED = {
    "shifts": (SHIFTS, "shift_id",
               ["shift_id", "shift_date", "shift_start", "shift_finish"]),
    "breaks": (BREAKS, "break_id",
               ["break_id", "shift_id", "break_start", "break_finish"]),
    "allowances": (ALLOWANCES, "allowance_id",
                   ["allowance_id", "shift_id", "allowance_value", "allowance_cost"]),
    "award_interpretations": (AWARDS, "award_id",
                              ["award_id", "shift_id", "award_date", "award_units", "award_cost"]),
}
TABLE_ORDER = ["shifts", "breaks", "allowances", "award_interpretations"]
CHILD_TABLES = TABLE_ORDER[1:]
COST_COLUMN = {
    "shifts": "shift_cost",
    "breaks": None,
    "allowances": "allowance_cost",
    "award_interpretations": "award_cost",
}

# The six stored KPI names, in snapshot order.
KPI_NAMES = [
    "mean_break_length_in_minutes",
    "total_number_of_paid_breaks",
    "mean_shift_cost",
    "max_break_free_shift_period_in_days",
    "min_shift_length_in_hours",
    "max_allowance_cost_14d",
]

# The nil UUID marks a record whose upstream system had no id for it.
NIL_ID = "00000000-0000-0000-0000-000000000000"
UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\\z"
