"""Column expressions shared by the jobs.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftflow.schemas import KPI_VALUE, MONEY_SUM, NIL_ID, UUID_PATTERN

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The first and last millisecond of the years 1 to 9999.
_TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string; NULL when NULL, misshapen or not a real date."""
    c = _col(c)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    """Exact UTC instant from epoch milliseconds; NULL for NULL and outside the years 1 to 9999."""
    return F.when(_col(c).between(*_TIMESTAMP_RANGE_MS), F.timestamp_millis(_col(c)))


def timestamp_to_epoch_ms(c: str | Column) -> Column:
    return F.unix_millis(_col(c))


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def trimmed(c: str | Column) -> Column:
    """Text without any leading or trailing white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def whole_units(start: str | Column, finish: str | Column, unit_seconds: int) -> Column:
    """Length between two instants in whole units, rounded half away from zero.

    Each end is first cut to its epoch second (the fraction is dropped), then the
    difference in seconds is divided by ``unit_seconds`` (60 for minutes, 3600 for
    hours). Integer arithmetic keeps the rounding exact; negative lengths keep
    their sign.
    """
    diff = F.unix_seconds(_col(finish)) - F.unix_seconds(_col(start))
    magnitude = _div(F.abs(diff) * 2 + F.lit(unit_seconds), F.lit(2 * unit_seconds))
    return (F.signum(diff).cast("bigint") * magnitude).cast("bigint")


def half_up_ratio(num: str | Column, den: str | Column, scale: int = 2,
                  out_type: str = "decimal(18,2)") -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` is an exact number (integer or decimal) and ``den`` a positive count.
    The quotient comes from integral division of decimals, so no binary floating
    point and no intermediate rounding is involved. NULL when ``den`` is 0 or NULL,
    or ``num`` is NULL.
    """
    n = _col(num).cast("decimal(38,10)")
    d = _col(den).cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(10 ** scale)
    magnitude = _div(scaled * 2 + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(out_type))


def _div(a: Column, b: Column) -> Column:
    """Exact truncating division (SQL ``div``); floor for non-negative operands."""
    return F.call_function("div", a, b)


def to_kpi_value(c: str | Column) -> Column:
    """Round half away from zero to two places and store as ``decimal(18,2)``."""
    return F.round(_col(c).cast("decimal(38,6)"), 2).cast(KPI_VALUE)


def array_cost_sum(arr: str | Column, field: str = "cost") -> Column:
    """SQL ``SUM`` over one decimal field of an array of structs.

    NULL elements are skipped and an array with no non-NULL value (or a NULL
    array) gives NULL, exactly as a grouped ``sum`` over the unnested rows would,
    but without unnesting, shuffling or joining.
    """
    arr = _col(arr)
    zero = F.lit(None).cast(MONEY_SUM)
    return F.aggregate(
        arr,
        zero,
        lambda acc, x: F.coalesce(acc + x[field], acc, x[field].cast(MONEY_SUM)).cast(MONEY_SUM),
    )


def conform_id(c: str | Column) -> Column:
    """Stored form of an id: lower-case UUID text; NULL for NULL, nil or malformed ids."""
    c = _col(c)
    low = F.lower(c)
    return F.when(c.rlike(UUID_PATTERN) & (low != F.lit(NIL_ID)), low)


def id_is_bad(c: str | Column) -> Column:
    """True when an id is present but is neither a UUID nor the nil id."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(UUID_PATTERN)
