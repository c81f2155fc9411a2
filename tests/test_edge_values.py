"""Values at the edge of what the tables can hold."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shiftflow import schemas
from shiftflow.functions.columns import conform_id, epoch_ms_to_timestamp, id_is_bad
from shiftflow.operators.reports import overlapping_breaks
from shiftflow.sources.paged_feed import FeedPageError, PagedFeedReader

ID = "3f2504e0-4f89-41d3-9a0c-0305e82c3301"


def test_id_with_a_line_end_is_bad(spark):
    rows = spark.createDataFrame([(ID,), (ID + "\n",)], "id string")
    assert [tuple(r) for r in rows.select(conform_id("id"), id_is_bad("id")).collect()] == [(ID, False), (None, True)]


def test_times_beyond_the_calendar_are_null(spark):
    rows = spark.createDataFrame([(0,), (2 ** 62,), (-(2 ** 62),), (None,)], "ms long")
    got = rows.select(F.unix_millis(epoch_ms_to_timestamp("ms"))).collect()
    assert [r[0] for r in got] == [0, None, None, None]


def test_breaks_that_overlap_for_microseconds(spark):
    start = dt.datetime(2026, 1, 1, 12)
    micro = dt.timedelta(microseconds=1)
    rows = [("a", "s", start, start + 5 * micro, True), ("b", "s", start + 4 * micro, start + 9 * micro, True),
            ("c", "s", start + 9 * micro, start + 10 * micro, True)]
    pairs = overlapping_breaks(spark.createDataFrame(rows, schemas.BREAKS)).collect()
    assert [(r["break_id_a"], r["break_id_b"], r["overlap_ms"]) for r in pairs] == [("a", "b", 0)]


def test_missing_page_before_later_pages_fails(tmp_path):
    """Made-up pages in the feed's form; the second of three is missing."""
    folder = tmp_path / "first_start=0"
    folder.mkdir()
    page = {"body": json.dumps({"results": [], "links": {"next": "/api/shifts"}})}
    (folder / "part-0.json").write_text("\n".join(json.dumps(page | {"page_start": k}) for k in (0, 4)))
    reader = PagedFeedReader({"base": "b", "transport": "dir", "root": str(tmp_path), "limit": "2",
                              "partitions": "1", "retries": "0"})
    with pytest.raises(FeedPageError):
        list(reader.read(reader.partitions()[0]))
