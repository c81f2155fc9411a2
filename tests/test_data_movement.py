"""Jobs move and hold no more rows than their work needs (every row is made up for the test)."""

import datetime as dt
import json

from shiftflow.operators import shift_versions
from shiftflow.operators.shift_versions import CONTENT
from shiftflow.sources.paged_feed import BATCH_PAGES, PagedFeedReader
from tests.helpers import assert_same_rows
from tests.test_records import T0, U1, U2, landed, rec


def test_history_compares_refetched_shifts_alone(spark, monkeypatch):
    first = landed(spark, [rec(U1), rec(U2)])
    later = landed(spark, [rec(U1.upper(), start=5, fetched=T0 + dt.timedelta(days=1))])
    whole, history = shift_versions.shift_history(first.unionByName(later)), shift_versions.shift_history(first)
    compared, build = [], shift_versions.shift_history
    monkeypatch.setattr(shift_versions, "shift_history", lambda rows: compared.append(rows.count()) or build(rows))
    extended = shift_versions.extend_history(history, later)
    columns = ["shift_id", "version", "valid_from", "valid_to", *CONTENT]
    assert_same_rows(extended.select(columns).collect(), whole.select(columns).collect())
    assert compared == [2]


def test_pages_are_read_in_small_batches(tmp_path):
    folder = tmp_path / "first_start=0"
    folder.mkdir()
    pages = [{"page_start": k, "body": json.dumps({"results": [], "links": {"next": "/api/shifts"} if k < 249 else {}})}
             for k in range(250)]
    (folder / "part-0.json").write_text("\n".join(map(json.dumps, pages)))
    reader = PagedFeedReader({"base": "b", "transport": "dir", "root": str(tmp_path), "limit": "1", "partitions": "1"})
    batches = list(reader.read(reader.partitions()[0]))
    assert [b.num_rows for b in batches] == [BATCH_PAGES, BATCH_PAGES, 250 - 2 * BATCH_PAGES]
    assert [start for b in batches for start in b.column("fetch_id").to_pylist()] == list(range(250))
