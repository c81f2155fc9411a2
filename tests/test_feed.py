"""Feed pages: good fetches, link following, decoding, checks and export.

Every page body here is made up for the test.
"""

import datetime as dt
import json

from shiftflow import schemas
from shiftflow.plans.export import export_pages, page_slice, position_index
from tests.builders import UTC, shift, tables

HOST = "http://feed-a.test"
T0 = dt.datetime(2027, 1, 2, tzinfo=UTC)


def url(start, limit=30):
    return f"/api/shifts?start={start}&limit={limit}"


def body(start, records, nxt=True, prev=None, limit=30, base=HOST):
    links = {"base": base}
    if start - limit >= 0:
        links["prev"] = url(start - limit, limit) if prev is None else prev
    if nxt:
        links["next"] = url(start + limit, limit) if nxt is True else nxt
    return json.dumps({"results": records, "links": links, "start": start, "limit": limit,
                       "size": len(records)})


def record(i, breaks=()):
    return {"id": f"00000000-0000-4000-8000-{i:012d}", "date": "2026-01-01", "start": 1000 * i,
            "finish": 1000 * i + 500, "breaks": list(breaks), "allowances": [],
            "award_interpretations": []}


def pages(spark, rows):
    data = [(i, base, u, status, text, T0 + dt.timedelta(seconds=i))
            for i, (base, u, status, text) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.FEED_PAGES)


def test_deep_page_reads_only_its_dates(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=k // 7) for k in range(100)]
    t = tables(spark, [shift(f"id-{k * 37 % 100:03d}", day, 0, 60) for k, day in enumerate(days)])
    want = [r.shift_id for r in t.shifts.orderBy("shift_date", "shift_id").collect()]
    index = position_index(t.shifts).cache()
    for start, limit in ((0, 1), (6, 2), (69, 30), (95, 30)):
        page = page_slice(t.shifts, start, limit, index)
        assert [(r.position, r.shift_id) for r in page.orderBy("position").collect()] == \
            list(enumerate(want))[start:start + limit]
    # Without the other dates the page is the same.
    needed = t.shifts.where(t.shifts.shift_date.between(days[69], days[71]))
    assert page_slice(needed, 69, 3, index).count() == 3


def test_paged_reader_round_trip(spark):
    import os

    from shiftflow.operators.normalize import nest
    from shiftflow.plans.export import paged_feed_roundtrip
    from shiftflow.session import scratch_path
    from shiftflow.sources.tables import read_tables
    from tests.helpers import assert_same_rows
    t = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    got = paged_feed_roundtrip(spark, t, scratch_path(spark, "test-feed-files"), partitions=3)
    cols = ["id", "date", "start", "finish", "breaks", "allowances", "award_interpretations"]
    assert_same_rows(got.select(*cols).collect(), nest(t).select(*cols).collect(), "round trip")
    starts = sorted(r.page_start for r in got.select("page_start").distinct().collect())
    assert starts == list(range(0, 200, 30))


def test_paged_reader_page_cap_and_failure(spark):
    import pytest

    from shiftflow.plans.export import write_pages
    from shiftflow.session import scratch_path
    from shiftflow.sources.paged_feed import read_paged_feed
    day = dt.date(2026, 1, 1)
    t = tables(spark, [shift(f"s{i:02d}", day, 0, 60) for i in range(10)])
    root = scratch_path(spark, "test-cap")
    write_pages(export_pages(t, limit=3), root, limit=3)
    ok = read_paged_feed(spark, HOST, transport="dir", root=root, limit=3, partitions=2)
    assert ok.where("status = 200").count() >= 4
    with pytest.raises(Exception, match="more than 2 pages"):
        read_paged_feed(spark, HOST, transport="dir", root=root, limit=3, partitions=1,
                        max_pages=2).collect()
