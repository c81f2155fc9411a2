"""The command line runs the snapshot and backfill jobs on a table folder."""

import os

from shiftflow.__main__ import main


def test_snapshot_and_backfill_commands(spark, capsys):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["snapshot", folder, "--as-of", "2027-01-01"])
    out = capsys.readouterr().out
    assert "mean_break_length_in_minutes" in out and "max_allowance_cost_14d" in out
    main(["backfill", folder, "2026-12-30", "2026-12-31"])
    out = capsys.readouterr().out
    assert out.count("total_number_of_paid_breaks") == 2
