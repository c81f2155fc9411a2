"""Snippets for the DuckDB SQL that states what some queries return.

The SQL constants beside each job are independent statements of its result,
written in the plain join-and-aggregate form, and the tests run them on DuckDB
against the same Parquet tables (registered as views under their table names).
"""


def half_up(num_int: str, scale_in: int, den: str, scale_out: int, out_type: str) -> str:
    """SQL for ``(num_int / 10^scale_in) / den`` rounded half away from zero.

    ``num_int`` must be an exact integer expression (a decimal sum times
    ``10^scale_in``); the result is exact, with no floating point involved.
    """
    lift = 10 ** scale_out
    unit = 10 ** scale_in
    q = f"((abs({num_int})::HUGEINT * 2 * {lift} + ({den}) * {unit}) // (2 * ({den}) * {unit}))"
    return (f"CASE WHEN ({den}) > 0 THEN "
            f"((sign({num_int}) * {q})::DECIMAL(38,0) / {lift})::{out_type} END")


def whole_units(start: str, finish: str, unit_seconds: int) -> str:
    """SQL for the length between two instants in whole units, half away from zero."""
    d = f"(epoch_ms({finish}) // 1000 - epoch_ms({start}) // 1000)"
    return f"(sign({d}) * ((abs({d}) * 2 + {unit_seconds}) // {2 * unit_seconds}))::BIGINT"
