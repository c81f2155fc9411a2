"""Nested feed records <-> the four flat stored tables.

Landed records keep the wire layout: scalar shift fields plus three arrays of
child structs. Flattening is a projection and three ``inline`` generators over
the same scan, so it needs no shuffle; the shift cost is summed inside each
record's own arrays instead of unnesting, aggregating and joining back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftflow.functions import (
    array_cost_sum,
    epoch_ms_to_timestamp,
    parse_date,
    timestamp_to_epoch_ms,
)
from shiftflow.schemas import MONEY, NIL_ID
from shiftflow.sources.tables import Tables


def record_cost() -> F.Column:
    """Exact cost of a record from its own arrays: allowances plus awards.

    NULL unless the record has at least one allowance and at least one award
    with a non-NULL cost, the rule the stored shift cost follows.
    """
    return array_cost_sum("allowances") + array_cost_sum("award_interpretations")


def normalize_shifts(records: DataFrame, keep_exact_cost: bool = False,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed shift row per landed record, repeated rows included.

    With ``keep_exact_cost`` the unrounded ``decimal(24,4)`` cost is kept as
    ``shift_cost_exact`` so that a later check can reject costs that do not fit.
    ``carry`` names record columns (such as ``fetched_at``) to pass through.
    """
    exact = record_cost()
    cols = [
        F.col("id").alias("shift_id"),
        parse_date("date").alias("shift_date"),
        epoch_ms_to_timestamp("start").alias("shift_start"),
        epoch_ms_to_timestamp("finish").alias("shift_finish"),
        exact.try_cast(MONEY).alias("shift_cost"),
    ]
    if keep_exact_cost:
        cols.append(exact.alias("shift_cost_exact"))
    return records.select(*cols, *carry)


def normalize_breaks(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed break row per element of the records' break arrays."""
    return (records
            .select(F.col("id").alias("_shift_id"), *carry, F.inline("breaks"))
            .select(F.col("id").alias("break_id"),
                    F.col("_shift_id").alias("shift_id"),
                    epoch_ms_to_timestamp("start").alias("break_start"),
                    epoch_ms_to_timestamp("finish").alias("break_finish"),
                    F.col("paid").alias("is_paid"), *carry))


def normalize_allowances(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed allowance row per element of the records' allowance arrays."""
    return (records
            .select(F.col("id").alias("_shift_id"), *carry, F.inline("allowances"))
            .select(F.col("id").alias("allowance_id"),
                    F.col("_shift_id").alias("shift_id"),
                    F.col("value").alias("allowance_value"),
                    F.col("cost").alias("allowance_cost"), *carry))


def normalize_awards(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed award-interpretation row per element of the records' award arrays."""
    return (records
            .select(F.col("id").alias("_shift_id"), *carry, F.inline("award_interpretations"))
            .select(F.col("id").alias("award_id"),
                    F.col("_shift_id").alias("shift_id"),
                    parse_date("date").alias("award_date"),
                    F.col("units").alias("award_units"),
                    F.col("cost").alias("award_cost"), *carry))


def normalize(records: DataFrame, keep_exact_cost: bool = False,
              carry: tuple[str, ...] = ()) -> Tables:
    """The four typed tables of a set of nested records, without validation."""
    return Tables(
        shifts=normalize_shifts(records, keep_exact_cost, carry),
        breaks=normalize_breaks(records, carry),
        allowances=normalize_allowances(records, carry),
        award_interpretations=normalize_awards(records, carry),
    )


def version_key(id_col: str = "id") -> F.Column:
    """Key that groups versions of one record: the id in lower case."""
    return F.lower(F.col(id_col))


def is_unkeyed(id_col: str = "id") -> F.Column:
    """Records without a usable id: NULL or the nil id (upstream had none)."""
    key = version_key(id_col)
    return key.isNull() | (key == F.lit(NIL_ID))


def latest_versions(landed: DataFrame) -> DataFrame:
    """Reduce landed records to the current version of each shift.

    Exact repeated rows collapse to one. For every keyed record, only the rows
    with the greatest ``fetched_at`` stay (distinct rows tied there all stay).
    Records with a NULL or nil id cannot be matched to each other and are all
    kept.

    The newest fetch per key comes from a grouped ``max`` over ids and times alone
    and a semi join, not a window. Whole records move once, for that join: equal
    ones are then side by side already. The unkeyed rows skip the join entirely.
    """
    columns = landed.columns
    keyed = landed.where(~is_unkeyed()).withColumn("_vkey", version_key())
    newest = keyed.groupBy("_vkey").agg(F.max("fetched_at").alias("fetched_at"))
    current = keyed.join(newest, ["_vkey", "fetched_at"], "left_semi").dropDuplicates().select(*columns)
    return current.unionByName(landed.where(is_unkeyed()).dropDuplicates())


def nest(tables: Tables) -> DataFrame:
    """Rebuild wire records from the flat tables, one per stored shift.

    Times become epoch milliseconds and dates ``yyyy-MM-dd`` text. Children of
    all three kinds are gathered in a single grouped pass (one shuffle on
    ``shift_id``) and ordered by id; a shift without children of a kind gets an
    empty array.
    """
    b = tables.breaks.select(
        "shift_id",
        F.struct(F.col("break_id").alias("id"),
                 timestamp_to_epoch_ms("break_start").alias("start"),
                 timestamp_to_epoch_ms("break_finish").alias("finish"),
                 F.col("is_paid").alias("paid")).alias("b"),
        F.lit(None).alias("a"), F.lit(None).alias("w"))
    a = tables.allowances.select(
        "shift_id", F.lit(None).alias("b"),
        F.struct(F.col("allowance_id").alias("id"),
                 F.col("allowance_value").alias("value"),
                 F.col("allowance_cost").alias("cost")).alias("a"),
        F.lit(None).alias("w"))
    w = tables.award_interpretations.select(
        "shift_id", F.lit(None).alias("b"), F.lit(None).alias("a"),
        F.struct(F.col("award_id").alias("id"),
                 F.date_format("award_date", "yyyy-MM-dd").alias("date"),
                 F.col("award_units").alias("units"),
                 F.col("award_cost").alias("cost")).alias("w"))
    b = b.withColumn("a", F.col("a").cast(a.schema["a"].dataType)).withColumn(
        "w", F.col("w").cast(w.schema["w"].dataType))
    a = a.withColumn("b", F.col("b").cast(b.schema["b"].dataType)).withColumn(
        "w", F.col("w").cast(w.schema["w"].dataType))
    w = w.withColumn("b", F.col("b").cast(b.schema["b"].dataType)).withColumn(
        "a", F.col("a").cast(a.schema["a"].dataType))
    children = (b.unionByName(a).unionByName(w)
                .groupBy("shift_id")
                .agg(F.sort_array(F.collect_list("b")).alias("breaks"),
                     F.sort_array(F.collect_list("a")).alias("allowances"),
                     F.sort_array(F.collect_list("w")).alias("award_interpretations")))
    empty_b = F.array().cast(children.schema["breaks"].dataType)
    empty_a = F.array().cast(children.schema["allowances"].dataType)
    empty_w = F.array().cast(children.schema["award_interpretations"].dataType)
    return (tables.shifts
            .join(children, "shift_id", "left")
            .select(F.col("shift_id").alias("id"),
                    F.date_format("shift_date", "yyyy-MM-dd").alias("date"),
                    timestamp_to_epoch_ms("shift_start").alias("start"),
                    timestamp_to_epoch_ms("shift_finish").alias("finish"),
                    F.coalesce("breaks", empty_b).alias("breaks"),
                    F.coalesce("allowances", empty_a).alias("allowances"),
                    F.coalesce("award_interpretations", empty_w).alias("award_interpretations")))
