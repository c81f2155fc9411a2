"""Training folds and bounded samples of labelled rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def sample_per_label(rows: DataFrame, label_col: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each label (all, if there are fewer), chosen by a hash of the id."""
    counts = rows.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    share = F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = [(F.col(label_col) == label) & (share < most / count) for label, count in counts]
    return rows.where(reduce(Column.__or__, chosen, F.lit(False)))
