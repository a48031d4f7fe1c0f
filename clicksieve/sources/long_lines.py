"""Read JSON lines whose integer arrays are too large for one task.

Files with such lines are read with a comma as the record separator, so that a line can span input
splits. The fragments are grouped into *slices* of bounded length, and a slice containing only
integers is a *run*. A line's *outline* is its text with each run replaced by its minimum and
maximum. The outline is thousands of times shorter and is valid JSON if and only if the line is, so
the regular parser can validate it. The runs are then joined back at their original positions, and
the arrays are split into aligned *pages*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.settings import max_task_rows
from clicksieve.sources.lines import assign_line_ids, with_json_record
from clicksieve.storage.scratch import materialize

_ITEMS_PER_SLICE = 10_000
# Spark reads Parquet in batches of thousands of rows, so arrays in materialized rows must be small.
_ITEMS_PER_PAGE = 250
_FILE_PATH_COLUMN = "_metadata.file_path"


class LongLines(NamedTuple):
    """Oversized lines, split into outlines and integer runs.

    Attributes:
        outlines: One row per ``line_id``, with its outline as ``raw_line`` and a ``marked_line``
            in which each run is replaced by a ``[number,length]`` placeholder.
        runs: The ``items`` of each placeholder (``mark``), one row per page starting at ``offset``.
    """

    outlines: DataFrame
    runs: DataFrame


class Records(NamedTuple):
    """Parsed lines of any length.

    Attributes:
        rows: The lines with their parsed ``record``. For a long line, the record is parsed from the
            outline. Only long lines have ``sizes``, the original lengths of their arrays.
        pages: The array pages of each long ``line_id``, each starting at index ``first``, or None
            if there are no long lines.
    """

    rows: DataFrame
    pages: DataFrame | None

    def size(self, name: str) -> Column:
        """Return the original length of the array in column ``name``."""
        parsed_size = array_size(name)
        return (
            parsed_size
            if self.pages is None
            else coalesce(col("sizes")[name], parsed_size)
        )

    def paged(self, rows: DataFrame) -> DataFrame:
        """Expand long lines in ``rows`` to one row per page. Arrays must be top-level columns."""
        if self.pages is None:
            return rows.withColumn("first", lit(0))
        rows = materialize(rows)
        array_fields = self.pages.drop("line_id", "first").columns
        long_rows = materialize(rows.filter("sizes IS NOT NULL").drop(*array_fields))
        regular_rows = rows.filter("sizes IS NULL").withColumn("first", lit(0))
        return union_by_name(
            regular_rows, null_safe_join(self.pages, long_rows, ["line_id"])
        )


def read_lines_chunked(
    spark: SparkSession, *paths: str
) -> tuple[DataFrame, LongLines | None]:
    """Read text files, returning regular ``(line_id, raw_line)`` rows and the long lines, if any.

    An initial scan finds the files in which a line exceeds the per-task item limit. Only those
    files have their names collected and their contents shuffled.
    """
    fragments = spark.read.text(list(paths), lineSep=",")
    limit = max_task_rows(spark)
    has_long_lines = col(_FILE_PATH_COLUMN).isin(
        long_files := _find_files_with_long_lines(fragments, limit)
    )
    regular_lines = assign_line_ids(
        spark.read.text(list(paths)).filter(~has_long_lines)
    )
    if not long_files:
        return regular_lines, None
    slices = materialize(
        _build_slices(fragments.filter(has_long_lines), min(limit, _ITEMS_PER_SLICE))
    )
    file_names = spark.createDataFrame(pa.table({"name": long_files}))
    file_names = file_names.withColumn("file", xxhash64("name"))
    outlines = materialize(
        _build_outlines(slices.filter(col("offset") == 0), file_names)
    )
    has_no_runs = col("raw_line") == col("marked_line")
    runs = slices.filter("mark IS NOT NULL").select("mark", "offset", "items")
    regular_lines = regular_lines.unionByName(
        outlines.filter(has_no_runs).drop("marked_line")
    )
    return regular_lines, LongLines(outlines.filter(~has_no_runs), runs)


def parse_records(
    lines: DataFrame,
    long_lines: LongLines | None,
    text: Column,
    record_schema: str,
    array_fields: Sequence[str],
) -> Records:
    """Apply :func:`with_json_record` to lines of any length, paging long lines' ``array_fields``.

    ``text`` must depend only on ``raw_line``.
    """
    regular_rows = with_json_record(lines, text, record_schema)
    if long_lines is None:
        return Records(regular_rows, None)
    long_rows = with_json_record(long_lines.outlines, text, record_schema)
    marked = long_rows.withColumnsRenamed({"raw_line": "outline", "record": "fields"})
    marked = marked.withColumnRenamed("marked_line", "raw_line")
    marked = with_json_record(
        marked, text, ", ".join(f"{name}: array<string>" for name in array_fields)
    )
    # Any value parses as a string, so keep an array only if it parsed as integers in the outline.
    mark_exprs = (
        f"if(fields.`{name}` IS NULL, NULL, record.`{name}`) AS `{name}`"
        for name in array_fields
    )
    long_rows = materialize(
        marked.selectExpr(
            "line_id",
            "outline raw_line",
            "fields record",
            f"struct({', '.join(mark_exprs)}) marks",
        )
    )

    def get_array_size(name: str) -> Column:
        lengths = transform(col("marks")[name], _get_item_count)
        return aggregate(lengths, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            name
        )

    with_sizes = long_rows.withColumn(
        "sizes", struct(*map(get_array_size, array_fields))
    ).drop("marks")
    return Records(
        union_by_name(regular_rows, with_sizes),
        materialize(_build_pages(long_rows, long_lines.runs, array_fields)),
    )


def _find_files_with_long_lines(fragments: DataFrame, limit: int) -> list[str]:
    """Return the paths of all files containing a line of more than ``2 * limit`` items.

    Files containing a line of more than ``limit`` items may also be included.
    """
    has_newline = col("value").contains("\n") | col("value").contains("\r")
    buckets = fragments.select(
        col(_FILE_PATH_COLUMN).alias("file"),
        expr(f"monotonically_increasing_id() div {limit} AS stretch"),
        has_newline.alias("ends_line"),
    ).groupBy("file", "stretch")
    single_line_buckets = buckets.agg(count_if(~col("ends_line")).alias("n")).filter(
        col("n") == limit
    )
    return [
        row["file"] for row in single_line_buckets.select("file").distinct().collect()
    ]


def _build_slices(fragments: DataFrame, most: int) -> DataFrame:
    """Group fragments into slices of up to ``most`` items, each with its outline ``text``.

    Each run also gets a ``mark`` placeholder and is exploded into one row per page.
    """
    indexed = fragments.select(
        xxhash64(_FILE_PATH_COLUMN).alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        col("value").cast("binary"),
    )
    schema = "file long, block long, row long, length long, text binary"
    slices = indexed.mapInArrow(partial(_concat_fragments, most), schema)
    text = col("text").cast("string")
    parsed_items = from_json(concat(lit("["), text, lit("]")), "array<bigint>")
    slices = slices.withColumn(
        "items", when(text.rlike(r"\A[-0-9, ]+\z"), parsed_items)
    )
    is_run = array_size("items") == col("length")
    min_max = format_string("%d,%d", array_min("items"), array_max("items"))
    slices = slices.withColumns(
        {
            "text": when(is_run, min_max).otherwise(text),
            "mark": when(is_run, format_string("[%d,%d]", "row", "length")),
        }
    )
    offsets = expr(
        f"sequence(0L, if(mark IS NULL, 0L, length - 1), {_ITEMS_PER_PAGE}L)"
    )
    page_items = F.slice("items", col("offset").cast("int") + 1, _ITEMS_PER_PAGE)
    return slices.withColumn("offset", explode(offsets)).withColumn("items", page_items)


def _concat_fragments(
    most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_slice_start = np.arange(len(batch)) % most == 0
        for split_key in (batch["file"].to_numpy(), batch["block"].to_numpy()):
            is_slice_start[1:] |= split_key[1:] != split_key[:-1]
        offsets = np.append(np.flatnonzero(is_slice_start), len(batch))
        fragments = pa.ListArray.from_arrays(offsets, batch["value"].cast(pa.binary()))
        slices = batch.drop_columns("value").take(offsets[:-1])
        slices = slices.append_column("length", pa.array(np.diff(offsets)))
        yield slices.append_column("text", pc.binary_join(fragments, b","))


def _build_outlines(slices: DataFrame, file_names: DataFrame) -> DataFrame:
    """Reassemble slices into outlines, numbered by the count of preceding newlines in the file."""
    slices = slices.withColumn("parts", split("text", r"\r\n|\r|\n"))
    newline_counts = slices.select(
        "file", "block", "row", (F.size("parts") - 1).alias("ends")
    )
    file_window = Window.partitionBy("file")
    line_numbers = newline_counts.select(
        "row",
        (F.sum("ends").over(file_window.orderBy("block", "row")) - col("ends")).alias(
            "before"
        ),
        F.sum("ends").over(file_window).alias("last_line"),
    )
    parts = slices.join(line_numbers, "row").select(
        "*", posexplode("parts").alias("n", "part")
    )
    part = struct("block", "row", "part", coalesce("mark", "part").alias("marked"))
    lines = parts.groupBy(
        "file", "last_line", (col("before") + col("n")).alias("line")
    ).agg(sort_array(collect_list(part)).alias("parts"))
    # Text after a file's final newline counts as a line only if it is non-empty.
    lines = lines.filter("line < last_line OR parts.part != array('')")
    return null_safe_join(lines, file_names, ["file"]).selectExpr(
        "struct(name AS file, 0L AS block, line AS row) AS line_id",
        "array_join(parts.part, ',') AS raw_line",
        "array_join(parts.marked, ',') AS marked_line",
    )


def _get_item_count(mark: Column) -> Column:
    """Return the run length encoded in a placeholder, or 1 for a literal item."""
    length = regexp_extract(mark, r",([0-9]+)\]", 1).try_cast("bigint")
    return coalesce(length, lit(1))


def _build_pages(
    long_rows: DataFrame, runs: DataFrame, array_fields: Sequence[str]
) -> DataFrame:
    page_size = min(max_task_rows(long_rows.sparkSession), _ITEMS_PER_PAGE)
    marks = long_rows.select(
        "line_id", posexplode(array("marks.*")).alias("list", "marks")
    )
    marks = marks.select("line_id", "list", posexplode("marks").alias("place", "mark"))
    length = _get_item_count(col("mark"))
    running_total = F.sum(length).over(
        Window.partitionBy("line_id", "list").orderBy("place")
    )
    marks = materialize(marks.withColumn("start", running_total - length))
    is_run = col("mark").startswith("[").eqNullSafe(True)
    literals = marks.filter(~is_run).withColumn(
        "items", array(col("mark").try_cast("bigint"))
    )
    joined_runs = runs.join(marks.filter(is_run), "mark")
    segments = union_by_name(
        literals, joined_runs.withColumn("start", col("start") + col("offset"))
    )

    page_starts = (
        f"sequence(start - start % {page_size}, start + size(items) - 1, {page_size}L)"
    )
    item_offset = "greatest(first - start, 0)"
    page_items = f"slice(items, int({item_offset} + 1), int(first + {page_size} - start - {item_offset}))"
    page_segments = segments.withColumn("first", expr(f"explode({page_starts})"))
    page_segments = page_segments.selectExpr(
        "line_id", "first", "list", f"struct(start, {page_items} AS items) AS cut"
    )

    def collect_page_items(array_index: int, name: str) -> Column:
        array_segments = collect_list(when(col("list") == array_index, col("cut")))
        return flatten(sort_array(array_segments)["items"]).alias(name)

    # Repartition first, since map-side aggregation with collect_list would not shrink the shuffle.
    by_page = page_segments.repartition("line_id", "first").groupBy("line_id", "first")
    return by_page.agg(
        *(collect_page_items(i, name) for i, name in enumerate(array_fields))
    )
