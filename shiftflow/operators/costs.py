"""Shift cost from its children, and checks of the recorded cost.

A stored shift's cost is the sum of its allowance costs plus the sum of its
award costs. It is defined only when the shift has both kinds of child; with
``missing_cost='zero'`` a missing side counts as 0 instead.

Children of all kinds are rolled up per shift in one grouped pass: the union of
the child tables is partially aggregated before the shuffle, so a shift with
very many children costs no more than a few rows on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftflow.schemas import MONEY, MONEY_SUM
from shiftflow.sources.tables import Tables


def allowance_totals(allowances: DataFrame) -> DataFrame:
    """Exact total allowance cost and count per shift that has allowances."""
    return (allowances.groupBy("shift_id")
            .agg(F.sum("allowance_cost").cast(MONEY_SUM).alias("total_allowance_cost"),
                 F.count(F.lit(1)).alias("allowance_count")))


def award_totals(awards: DataFrame) -> DataFrame:
    """Exact total award cost and count per shift that has awards."""
    return (awards.groupBy("shift_id")
            .agg(F.sum("award_cost").cast(MONEY_SUM).alias("total_award_cost"),
                 F.count(F.lit(1)).alias("award_count")))


def child_rollup(tables: Tables) -> DataFrame:
    """Per shift id: break, paid-break, allowance and award counts and cost sums.

    Only shift ids that have at least one child get a row.
    """
    zero = F.lit(0).cast("bigint")
    no_money = F.lit(None).cast(MONEY)
    parts = [
        tables.breaks.select(
            "shift_id", F.lit(1).cast("bigint").alias("n_breaks"),
            F.when(F.col("is_paid"), 1).otherwise(0).cast("bigint").alias("n_paid"),
            zero.alias("n_allowances"), no_money.alias("allowance_cost"),
            zero.alias("n_awards"), no_money.alias("award_cost")),
        tables.allowances.select(
            "shift_id", zero.alias("n_breaks"), zero.alias("n_paid"),
            F.lit(1).cast("bigint").alias("n_allowances"), F.col("allowance_cost"),
            zero.alias("n_awards"), no_money.alias("award_cost")),
        tables.award_interpretations.select(
            "shift_id", zero.alias("n_breaks"), zero.alias("n_paid"),
            zero.alias("n_allowances"), no_money.alias("allowance_cost"),
            F.lit(1).cast("bigint").alias("n_awards"), F.col("award_cost")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (union.groupBy("shift_id")
            .agg(F.sum("n_breaks").alias("breaks"),
                 F.sum("n_paid").alias("paid_breaks"),
                 F.sum("n_allowances").alias("allowance_count"),
                 F.sum("allowance_cost").cast(MONEY_SUM).alias("allowance_total"),
                 F.sum("n_awards").alias("award_count"),
                 F.sum("award_cost").cast(MONEY_SUM).alias("award_total")))


def _money_rollup(tables: Tables) -> DataFrame:
    """Allowance and award sums and counts per shift id, in one shuffle."""
    no_money = F.lit(None).cast(MONEY)
    union = (tables.allowances.select("shift_id", F.col("allowance_cost").alias("a"),
                                      no_money.alias("w"))
             .unionByName(tables.award_interpretations.select(
                 "shift_id", no_money.alias("a"), F.col("award_cost").alias("w"))))
    return (union.groupBy("shift_id")
            .agg(F.sum("a").cast(MONEY_SUM).alias("allowance_total"),
                 F.count("a").alias("allowance_count"),
                 F.sum("w").cast(MONEY_SUM).alias("award_total"),
                 F.count("w").alias("award_count")))


def cost_from_totals(allowance_total: F.Column, award_total: F.Column,
                     missing_cost: str = "null") -> F.Column:
    if missing_cost == "null":
        total = allowance_total + award_total
    elif missing_cost == "zero":
        total = F.coalesce(allowance_total, F.lit(0)) + F.coalesce(award_total, F.lit(0))
    else:
        raise ValueError("missing_cost must be 'null' or 'zero'")
    return total.cast(MONEY)


def cost_both_sides(allowances: DataFrame, awards: DataFrame) -> DataFrame:
    """Cost of the shifts that have both allowances and awards (inner join of totals)."""
    joined = allowance_totals(allowances).join(award_totals(awards), "shift_id", "inner")
    return joined.select(
        "shift_id", "total_allowance_cost", "total_award_cost",
        cost_from_totals(F.col("total_allowance_cost"), F.col("total_award_cost")).alias("shift_cost"))


def shift_cost(tables: Tables, missing_cost: str = "null") -> DataFrame:
    """Every stored shift with its cost recomputed from its stored children."""
    money = _money_rollup(tables)
    return (tables.shifts.select("shift_id")
            .join(money, "shift_id", "left")
            .select("shift_id",
                    cost_from_totals(F.col("allowance_total"), F.col("award_total"),
                                     missing_cost).alias("shift_cost")))


def with_shift_cost(tables: Tables, missing_cost: str = "null") -> DataFrame:
    """The shifts table with ``shift_cost`` replaced by the recomputed cost."""
    recomputed = shift_cost(tables, missing_cost).withColumnRenamed("shift_cost", "_cost")
    return (tables.shifts.join(recomputed, "shift_id", "left")
            .select("shift_id", "shift_date", "shift_start", "shift_finish",
                    F.col("_cost").alias("shift_cost")))


def shift_cost_audit(tables: Tables) -> DataFrame:
    """Stored shifts whose recorded cost differs from the recomputed one (NULL-safe)."""
    recomputed = shift_cost(tables).withColumnRenamed("shift_cost", "computed_cost")
    return (tables.shifts.select("shift_id", F.col("shift_cost").alias("stored_cost"))
            .join(recomputed, "shift_id", "left")
            .where(~F.col("stored_cost").eqNullSafe(F.col("computed_cost")))
            .select("shift_id", "stored_cost", "computed_cost",
                    (F.col("stored_cost") - F.col("computed_cost")).cast("decimal(14,4)")
                    .alias("difference")))


ALLOWANCE_TOTALS_SQL = """
SELECT shift_id, sum(allowance_cost)::DECIMAL(23,4) AS total_allowance_cost,
       count(*)::BIGINT AS allowance_count
FROM allowances GROUP BY shift_id
"""

AWARD_TOTALS_SQL = """
SELECT shift_id, sum(award_cost)::DECIMAL(23,4) AS total_award_cost,
       count(*)::BIGINT AS award_count
FROM award_interpretations GROUP BY shift_id
"""

COST_BOTH_SIDES_SQL = """
WITH a AS (SELECT shift_id, sum(allowance_cost) AS ta FROM allowances GROUP BY shift_id),
     w AS (SELECT shift_id, sum(award_cost) AS tw FROM award_interpretations GROUP BY shift_id)
SELECT shift_id, ta::DECIMAL(23,4) AS total_allowance_cost, tw::DECIMAL(23,4) AS total_award_cost,
       (ta + tw)::DECIMAL(13,4) AS shift_cost
FROM a JOIN w USING (shift_id)
"""

SHIFT_COST_SQL = """
WITH a AS (SELECT shift_id, sum(allowance_cost) AS ta FROM allowances GROUP BY shift_id),
     w AS (SELECT shift_id, sum(award_cost) AS tw FROM award_interpretations GROUP BY shift_id)
SELECT s.shift_id, (a.ta + w.tw)::DECIMAL(13,4) AS shift_cost
FROM shifts s LEFT JOIN a USING (shift_id) LEFT JOIN w USING (shift_id)
"""

SHIFT_COST_ZERO_MODE_SQL = """
WITH a AS (SELECT shift_id, sum(allowance_cost) AS ta FROM allowances GROUP BY shift_id),
     w AS (SELECT shift_id, sum(award_cost) AS tw FROM award_interpretations GROUP BY shift_id)
SELECT s.shift_id, (coalesce(a.ta, 0) + coalesce(w.tw, 0))::DECIMAL(13,4) AS shift_cost
FROM shifts s LEFT JOIN a USING (shift_id) LEFT JOIN w USING (shift_id)
"""

SHIFT_COST_AUDIT_SQL = """
WITH a AS (SELECT shift_id, sum(allowance_cost) AS ta FROM allowances GROUP BY shift_id),
     w AS (SELECT shift_id, sum(award_cost) AS tw FROM award_interpretations GROUP BY shift_id),
     c AS (SELECT s.shift_id, s.shift_cost AS stored_cost,
                  (a.ta + w.tw)::DECIMAL(13,4) AS computed_cost
           FROM shifts s LEFT JOIN a USING (shift_id) LEFT JOIN w USING (shift_id))
SELECT shift_id, stored_cost, computed_cost,
       (stored_cost - computed_cost)::DECIMAL(14,4) AS difference
FROM c WHERE stored_cost IS DISTINCT FROM computed_cost
"""


# Runners: read the stored tables under ``base`` and return the result.

def _tables(spark, base):
    from shiftflow.sources.tables import read_tables
    return read_tables(spark, base)


def run_allowance_totals(spark, base: str) -> DataFrame:
    return allowance_totals(_tables(spark, base).allowances)


def run_award_totals(spark, base: str) -> DataFrame:
    return award_totals(_tables(spark, base).award_interpretations)


def run_cost_both_sides(spark, base: str) -> DataFrame:
    t = _tables(spark, base)
    return cost_both_sides(t.allowances, t.award_interpretations)


def run_shift_cost(spark, base: str) -> DataFrame:
    return shift_cost(_tables(spark, base))


def run_shift_cost_zero_mode(spark, base: str) -> DataFrame:
    return shift_cost(_tables(spark, base), missing_cost="zero")


def run_shift_cost_audit(spark, base: str) -> DataFrame:
    return shift_cost_audit(_tables(spark, base))
