"""Reading an offset/limit JSON feed in parallel, as a Spark data source.

The feed serves pages at ``/api/shifts?start=S&limit=L``; a page past the end
is empty and has no next link. Pages carry no total, but they are addressed by
offset, so partition ``i`` of ``N`` fetches pages ``i, i+N, i+2N, ...`` until it
gets a page without a next link. Every partition runs on an executor, so the
fetches of a long feed are spread over the cluster instead of looping on the
driver. Each fetch is retried with a timeout, then the read fails; a page cap
that would cut off data also fails the read instead of returning a partial
feed. The output has the shape of the fetch log (``feed_pages``), so link
following, decoding and validation apply unchanged.

The transport is pluggable: ``http`` fetches over the network, ``dir`` reads
the files that the page export writes: JSON lines of ``page_start`` and ``body``,
``FOLDER_PAGES`` pages to a folder ``<root>/first_start=<S>/``. There, a partition
fetches all pages of a folder before it goes on, so each file is read once.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = ("fetch_id bigint, feed_base string, url string, status int, body string, "
                "fetched_at timestamp")
FOLDER_PAGES = 1_000
BATCH_PAGES = 100


class FeedPageError(RuntimeError):
    """A page could not be fetched, or a page cap would cut off the feed."""


def _http_get(url: str, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


def _is_object(body: str) -> bool:
    """Whether a body arrived whole: a truncated page is no JSON object."""
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def _read_folder(root: str, first: int) -> dict[int, str]:
    """Page bodies by offset, from one folder on any filesystem Arrow can open."""
    from pyarrow import fs as pafs
    filesystem, path = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
    found = {}
    for file in filesystem.get_file_info(pafs.FileSelector(f"{path}/first_start={first}", allow_not_found=True)):
        if not file.base_name.startswith((".", "_")):
            with filesystem.open_input_stream(file.path) as handle:
                pages = map(json.loads, handle.read().splitlines())
                found |= {page["page_start"]: page["body"] for page in pages}
    return found


def _last_folder(root: str) -> int:
    from pyarrow import fs as pafs
    filesystem, path = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
    names = (f.base_name.partition("=") for f in filesystem.get_file_info(pafs.FileSelector(path)))
    return max((int(value) for name, _, value in names if name == "first_start"), default=-1)


class _Stride(InputPartition):
    def __init__(self, index: int, count: int):
        super().__init__(index)
        self.index = index
        self.count = count


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base = options["base"]
        self.transport = options.get("transport", "http")
        self.root = options.get("root", "").rstrip("/")
        self.limit = int(options.get("limit", "30"))
        self.partitions_n = int(options.get("partitions", "8"))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "3"))
        self.max_pages = int(options["max_pages"]) if "max_pages" in options else None

        self.folder: tuple[int, dict[int, str]] = (-1, {})

    def partitions(self):
        return [_Stride(i, self.partitions_n) for i in range(self.partitions_n)]

    def _stored_page(self, start: int) -> tuple[int, str]:
        """A stored page; an empty page past the end of the feed, an error when later pages exist."""
        first = start - start % (self.limit * FOLDER_PAGES)
        if self.folder[0] != first:
            self.folder = first, _read_folder(self.root, first)
        pages = self.folder[1]
        if start in pages:
            return 200, pages[start]
        if max(pages, default=-1) > start or _last_folder(self.root) > first:
            return 404, '{"detail":"missing page"}'
        return 200, json.dumps({"results": [], "links": {}, "start": start, "limit": self.limit, "size": 0})

    def _fetch(self, start: int) -> tuple[int, str]:
        status, body = 0, ""
        for attempt in range(self.retries + 1):
            try:
                if self.transport == "dir":
                    status, body = self._stored_page(start)
                else:
                    url = f"{self.base}/api/shifts?start={start}&limit={self.limit}"
                    status, body = _http_get(url, self.timeout)
            except OSError as error:
                status, body = -1, str(error)
            if status == 200 and _is_object(body):
                return status, body
            time.sleep(min(2 ** attempt, 30) * 0.1)
        raise FeedPageError(f"page at offset {start} failed with status {status}: {body[:200]}")

    def read(self, partition: _Stride):
        """The partition's fetches, in batches of ``BATCH_PAGES``, so few page bodies are in memory at once."""
        import itertools

        import pyarrow as pa
        schema = pa.schema([("fetch_id", pa.int64()), ("feed_base", pa.string()), ("url", pa.string()),
                            ("status", pa.int32()), ("body", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC"))])
        for rows in itertools.batched(self.fetches(partition), BATCH_PAGES):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def fetches(self, partition: _Stride):
        run = FOLDER_PAGES if self.transport == "dir" else 1
        page = partition.index * run
        while True:
            start = page * self.limit
            status, body = self._fetch(start)
            fetched_at = dt.datetime.now(dt.timezone.utc)
            url = f"/api/shifts?start={start}&limit={self.limit}"
            yield (page, self.base, url, status, body, fetched_at)
            try:
                has_next = bool(json.loads(body).get("links", {}).get("next"))
            except (ValueError, AttributeError) as error:
                raise FeedPageError(f"page at offset {start} is not a JSON object") from error
            if not has_next:
                return
            page += 1 if (page + 1) % run else (partition.count - 1) * run + 1
            if self.max_pages is not None and page >= self.max_pages:
                raise FeedPageError(f"the feed has more than {self.max_pages} pages")


class PagedFeedDataSource(DataSource):
    """``spark.read.format("paged_feed").option("base", ...)`` gives a fetch log."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema):
        return PagedFeedReader(dict(self.options))


def read_paged_feed(spark, base: str, **options: str):
    """Fetch every page of a feed in parallel; returns a DataFrame shaped like ``feed_pages``."""
    # Ship this module's code with the reader, so executors need no installed package.
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedFeedDataSource)
    reader = spark.read.format("paged_feed").option("base", base)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
