"""Exporting stored shifts as feed pages, and reading one page of them.

Feed order is ``shift_date`` then ``shift_id``. Whole-table positions come
from one range-partitioned sort: each row records its partition and its index
within it (``monotonically_increasing_id`` right after the sort), and each
partition's row count (one small row per partition) gives its starting offset. So positions need neither a global ``row_number`` (one task)
nor a per-date window (one task per busy date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftflow.operators.normalize import nest
from shiftflow.sources.paged_feed import FOLDER_PAGES, read_paged_feed
from shiftflow.sources.tables import Tables, read_table, read_tables

PAGE_LIMIT = 30
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based ``position`` in the total order given by ``order``.

    The rows are range-partitioned and sorted by ``order``; in the same stage
    each row records its partition and its index within it, and the result is
    staged as Parquet. Partition sizes (one small row per partition) give each
    partition's starting offset.
    """
    from shiftflow.session import stage
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", mid)
               .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
               .withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
               .drop("_mid"))
    tagged = stage(ordered, "positions")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single ordered window over it is tiny.
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_offset") + F.col("_row"))
            .drop("_part", "_row", "_offset"))


def position_index(shifts: DataFrame) -> DataFrame:
    """Where each date begins in feed order: ``shift_date, first_position, shifts``.

    One row per calendar date, made from the date column alone. Write it out beside the shifts and
    hand it to :func:`page_slice`, and make it anew when shifts were added or removed.
    """
    counts = shifts.groupBy("shift_date").agg(F.count("*").alias("shifts"))
    until = F.sum("shifts").over(Window.orderBy("shift_date"))
    return counts.select("shift_date", (until - F.col("shifts")).alias("first_position"), "shifts")


def page_slice(shifts: DataFrame, start: int = 60, limit: int = 30, index: DataFrame | None = None) -> DataFrame:
    """Shifts at feed positions ``start`` to ``start + limit - 1`` (empty past the end).

    Fails unless ``start >= 0`` and ``1 <= limit <= 30``. ``index`` is a stored
    :func:`position_index`, or else it is derived. Only the dates that hold the page are read, however
    deep it lies, and each of their tasks keeps no more rows than lie between the first of these dates
    and the end of the page.
    """
    if start < 0 or not 1 <= limit <= PAGE_LIMIT:
        raise ValueError(f"need start >= 0 and 1 <= limit <= {PAGE_LIMIT}, got {start}, {limit}")
    index = position_index(shifts) if index is None else index
    held = index.where((F.col("first_position") < start + limit)
                       & (F.col("first_position") + F.col("shifts") > start))
    first, last, before = held.agg(F.min("shift_date"), F.max("shift_date"), F.min("first_position")).first()
    rows = shifts.where(F.col("shift_date").between(F.lit(first), F.lit(last)))
    top = rows.orderBy("shift_date", "shift_id").limit(start + limit - (before or 0))
    pos = F.row_number().over(Window.orderBy("shift_date", "shift_id")) - 1 + F.lit(before or 0)
    return (top.select(pos.cast("bigint").alias("position"), *shifts.columns)
            .where(F.col("position") >= start))


def export_pages(tables: Tables, limit: int = PAGE_LIMIT, base_url: str = "") -> DataFrame:
    """The stored shifts as JSON pages of ``limit`` records in feed order.

    Returns ``page_start, size, prev_link, next_link, first_shift_id,
    last_shift_id, body``; ``body`` is the feed's page envelope with absent
    links left out and each record in wire form.
    """
    records = nest(tables).withColumnRenamed("id", "shift_id")
    ordered = records.withColumn("shift_date_key", F.col("date"))
    positioned = with_positions(ordered, ["shift_date_key", "shift_id"])
    total = positioned.agg(F.count(F.lit(1)).alias("_total"))
    record = F.struct(F.col("shift_id").alias("id"), "date", "start", "finish", "breaks",
                      "allowances", "award_interpretations")
    pages = (positioned.withColumn("page", F.floor(F.col("position") / limit))
             .groupBy("page")
             .agg(F.sort_array(F.collect_list(F.struct("position", record.alias("r")))).alias("items")))
    pages = pages.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    page_start = (F.col("page") * limit).cast("bigint")
    prev_link = F.when(page_start - limit >= 0,
                       F.format_string("/api/shifts?start=%d&limit=%d", page_start - limit, F.lit(limit)))
    next_link = F.when(page_start + limit < F.col("_total"),
                       F.format_string("/api/shifts?start=%d&limit=%d", page_start + limit, F.lit(limit)))
    results = F.transform("items", lambda x: x["r"])
    links = F.struct(F.lit(base_url).alias("base"), prev_link.alias("prev"), next_link.alias("next"))
    body = F.concat(
        F.lit('{"results":'), F.to_json(results, {"ignoreNullFields": "false"}),
        F.lit(',"links":'), F.to_json(links),
        F.lit(',"start":'), page_start.cast("string"),
        F.lit(',"limit":'), F.lit(str(limit)),
        F.lit(',"size":'), F.size("items").cast("string"), F.lit("}"))
    return pages.select(
        page_start.alias("page_start"), F.size("items").cast("int").alias("size"),
        prev_link.alias("prev_link"), next_link.alias("next_link"),
        F.element_at("items", 1)["r"]["id"].alias("first_shift_id"),
        F.element_at("items", -1)["r"]["id"].alias("last_shift_id"),
        body.alias("body"))


def write_pages(pages: DataFrame, target: str, limit: int = PAGE_LIMIT) -> None:
    """Write pages as JSON lines (``page_start``, ``body``), a thousand pages to a file."""
    first = F.col("page_start") - F.col("page_start") % (limit * FOLDER_PAGES)
    (pages.select("page_start", "body", first.alias("first_start")).repartition("first_start")
     .write.partitionBy("first_start").json(target))


def paged_feed_roundtrip(spark: SparkSession, tables: Tables, target: str,
                         base_url: str = "http://feed.local", partitions: int = 4) -> DataFrame:
    """Export the shifts as pages, read them back through the paged feed reader, decode.

    Returns one row per record reached by following the links, in wire form;
    the records equal ``nest(tables)``.
    """
    from shiftflow.sources import feed
    write_pages(export_pages(tables, base_url=base_url), target)
    log = read_paged_feed(spark, base_url, transport="dir", root=target, partitions=partitions)
    return feed.unwrap_pages(feed.reached_pages(log)).drop("fetched_at")


def run_page_slice(spark: SparkSession, base: str) -> DataFrame:
    return page_slice(read_table(spark, base, "shifts"))


def run_nest_shift_records(spark: SparkSession, base: str) -> DataFrame:
    return nest(read_tables(spark, base))


def run_paged_feed_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    from shiftflow.session import scratch_path
    return paged_feed_roundtrip(spark, read_tables(spark, base), scratch_path(spark, "feed-files"))


def run_page_export_job(spark: SparkSession, base: str) -> DataFrame:
    from shiftflow.session import scratch_path
    pages = export_pages(read_tables(spark, base))
    target = scratch_path(spark, "pages")
    pages.write.parquet(target)
    written = spark.read.schema(pages.schema).parquet(target)
    write_pages(written, f"{target}-json")
    return written


PAGE_SLICE_SQL = """
SELECT * FROM (SELECT (row_number() OVER (ORDER BY shift_date, shift_id) - 1)::BIGINT AS position, *
               FROM shifts)
WHERE position >= 60 AND position < 90
"""

NEST_SHIFT_RECORDS_SQL = """
SELECT s.shift_id AS id, strftime(s.shift_date, '%Y-%m-%d') AS date,
       epoch_ms(s.shift_start) AS start, epoch_ms(s.shift_finish) AS finish,
       coalesce((SELECT list({'id': b.break_id, 'start': epoch_ms(b.break_start),
                              'finish': epoch_ms(b.break_finish), 'paid': b.is_paid}
                             ORDER BY b.break_id NULLS FIRST, b.break_start NULLS FIRST,
                                      b.break_finish NULLS FIRST, b.is_paid NULLS FIRST)
                 FROM breaks b WHERE b.shift_id = s.shift_id), []) AS breaks,
       coalesce((SELECT list({'id': a.allowance_id, 'value': a.allowance_value, 'cost': a.allowance_cost}
                             ORDER BY a.allowance_id NULLS FIRST, a.allowance_value NULLS FIRST,
                                      a.allowance_cost NULLS FIRST)
                 FROM allowances a WHERE a.shift_id = s.shift_id), []) AS allowances,
       coalesce((SELECT list({'id': w.award_id, 'date': strftime(w.award_date, '%Y-%m-%d'),
                              'units': w.award_units, 'cost': w.award_cost}
                             ORDER BY w.award_id NULLS FIRST, strftime(w.award_date, '%Y-%m-%d') NULLS FIRST,
                                      w.award_units NULLS FIRST, w.award_cost NULLS FIRST)
                 FROM award_interpretations w WHERE w.shift_id = s.shift_id), []) AS award_interpretations
FROM shifts s
"""

# The records come back in feed order, 30 to a page, as the nested form of the tables.
PAGED_FEED_ROUNDTRIP_SQL = f"""
WITH n AS ({NEST_SHIFT_RECORDS_SQL}),
     p AS (SELECT *, (row_number() OVER (ORDER BY date, id) - 1) AS pos FROM n)
SELECT 'http://feed.local' AS feed_base, (pos // 30 * 30)::BIGINT AS page_start,
       (pos % 30)::INTEGER AS position, id, date, start, finish, breaks, allowances,
       award_interpretations
FROM p
"""
