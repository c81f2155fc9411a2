"""Column-to-column helpers built only from Spark's built-in functions."""

from shiftflow.functions.columns import (
    array_cost_sum,
    conform_id,
    epoch_ms_to_timestamp,
    half_up_ratio,
    id_is_bad,
    month_start,
    parse_date,
    timestamp_to_epoch_ms,
    to_kpi_value,
    utc_date,
    whole_units,
)
