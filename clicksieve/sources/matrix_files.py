"""Read and write group matrices as JSON Lines, with all strings encoded as 64-bit ids.

Each line has the form ``{query, url, foc, uids: [], cols: [], rows: [], data: [], qhashes: []}``:
user ``uids[cols[i]]`` submitted query ``qhashes[rows[i]]`` ``data[i]`` times. URL 0 means no click.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    desc,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
)

from clicksieve.functions.hashing import text_id, url_id
from clicksieve.operators import GROUP, GROUP_ID_KEYS
from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.operators.matrices import FOCUSED, REST
from clicksieve.operators.ranking import top_n_per_group
from clicksieve.sources.fragments import Lists, cut_records, write_fragments
from clicksieve.sources.lines import ParseResult, split_records
from clicksieve.sources.long_lines import (
    LongLines,
    Records,
    parse_records,
    read_lines_chunked,
)
from clicksieve.storage.scratch import materialize

_ARRAY_FIELDS = ("uids", "cols", "rows", "data", "qhashes")
_RECORD_SCHEMA = "query: bigint, url: bigint, " + ", ".join(
    f"{name}: array<bigint>" for name in _ARRAY_FIELDS
)


def write_matrices(
    indexed_cells: DataFrame, groups: DataFrame, focused: str, rest: str
) -> None:
    """Write each matrix of materialized cells to the directory for its ``kind`` in ``groups``.

    String keys and labels are encoded as ids; existing ids are written unchanged.
    """
    has_string_keys = dict(indexed_cells.dtypes)["user_id"] == "string"
    encode_text, encode_url = (text_id, url_id) if has_string_keys else (col, col)

    def build_label_list(name: str, label_col: str, index_col: str) -> Lists:
        distinct_labels = indexed_cells.select(*GROUP, label_col, index_col).distinct()
        return Lists(distinct_labels, [index_col], {name: encode_text(label_col)})

    coordinates = {"cols": "col_index", "rows": "row_index", "data": "submits"}
    fields = [
        encode_text("query_text").alias("query"),
        encode_url("url").alias("url"),
        col("focusness").alias("foc"),
        col("kind"),
        build_label_list("uids", "user_id", "col_index"),
        Lists(indexed_cells, ["col_index", "row_index"], coordinates),
        build_label_list("qhashes", "cell_query", "row_index"),
    ]
    fragments = cut_records(groups, GROUP, fields, route=col("kind") != FOCUSED)
    write_fragments(fragments, focused, rest)


def parse_matrix_lines(
    lines: DataFrame, long_lines: LongLines | None = None, store: bool = False
) -> ParseResult:
    """Parse each group's latest valid line into ``(query_id, url_id, user_id, cell_query, submits)``.

    Duplicate entries for a cell are summed. Set ``store`` if the rejects will also be read.
    Rejected ``long_lines`` are represented by their outlines.
    """
    records = parse_records(
        lines, long_lines, col("raw_line"), _RECORD_SCHEMA, _ARRAY_FIELDS
    )
    flattened = records.rows.select("*", "record.*").drop("record")
    flattened = flattened.withColumnsRenamed({"query": "query_id", "url": "url_id"})
    matrices, rejects = split_records(flattened, _is_valid_matrix(records), store)
    latest = top_n_per_group(matrices, GROUP_ID_KEYS, [desc("line_id")], 1, "recency")
    if long_lines is None:
        cells = _extract_cells_from_rows(latest)
    else:
        pages = records.paged(latest)
        is_unpaged = isnull("sizes")
        cells = union_by_name(
            _extract_cells_from_rows(pages.filter(is_unpaged)),
            _extract_cells_from_pages(pages.filter(~is_unpaged)),
        )
    cells = cells.groupBy(*GROUP_ID_KEYS, "user_id", "cell_query")
    return ParseResult(cells.agg(F.sum("submits").alias("submits")), rejects)


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read matrices of any size from files and return the cells from :func:`parse_matrix_lines`."""
    return parse_matrix_lines(*read_lines_chunked(spark, path)).rows


def read_cells_with_kind(spark: SparkSession, focused: str, rest: str) -> DataFrame:
    """Read cells from the ``focused`` and ``rest`` directories, tagging each with its ``kind``."""
    cells_by_kind = {
        FOCUSED: read_matrices(spark, focused),
        REST: read_matrices(spark, rest),
    }
    return union_by_name(
        *(df.withColumn("kind", lit(kind)) for kind, df in cells_by_kind.items())
    )


def _extract_cells_from_rows(matrices: DataFrame) -> DataFrame:
    def resolve_labels(entry: Column) -> Column:
        return struct(
            get("uids", entry["cols"].cast("int")).alias("user_id"),
            get("qhashes", entry["rows"].cast("int")).alias("cell_query"),
            entry["data"].alias("submits"),
        )

    entries = arrays_zip("rows", "cols", "data")
    return matrices.select(*GROUP_ID_KEYS, inline(transform(entries, resolve_labels)))


def _extract_cells_from_pages(pages: DataFrame) -> DataFrame:
    """Extract cells and resolve their labels with joins, since a label may be on any page."""
    cells = pages.select(*GROUP_ID_KEYS, inline(arrays_zip("rows", "cols", "data")))
    for index_col, labels_col, output_col in (
        ("cols", "uids", "user_id"),
        ("rows", "qhashes", "cell_query"),
    ):
        lookup = pages.select(
            *GROUP_ID_KEYS, "first", posexplode(labels_col).alias("place", output_col)
        )
        lookup = lookup.selectExpr(
            *GROUP_ID_KEYS, f"first + place AS `{index_col}`", output_col
        )
        cells = null_safe_join(cells, materialize(lookup), [*GROUP_ID_KEYS, index_col])
    return cells.select(
        *GROUP_ID_KEYS, "user_id", "cell_query", col("data").alias("submits")
    )


def _is_valid_matrix(records: Records) -> Column:
    def has_valid_indices(index_col: str, labels_col: str) -> Column:
        in_bounds = (array_min(index_col) >= 0) & (
            array_max(index_col) < records.size(labels_col)
        )
        return in_bounds & (records.size(index_col) == records.size("data"))

    rules = [
        expr("query_id IS NOT NULL AND url_id IS NOT NULL"),
        *(
            expr(f"forall(`{name}`, item -> item IS NOT NULL)")
            for name in _ARRAY_FIELDS
        ),
        has_valid_indices("rows", "qhashes"),
        has_valid_indices("cols", "uids"),
        array_min("data") > 0,
    ]
    return reduce(and_, rules).eqNullSafe(True)
