"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents the same expected number of copies, such as 1.4. The
integer part is always included. Fractional parts are rounded in pairs: each pivotal step randomly
shifts mass, measured in words, between two documents until one fraction is 0 or 1. This preserves
each document's expectation and the source's total, so a source misses its target by less than one
document, whereas the error of independent Bernoulli sampling grows with the square root of the
document count. Rounding runs as a tree reduction whose nodes hold a few thousand rows each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clicksieve.llm.columns import (
    fingerprint,
    unwrap_rows,
    text_or_empty,
    word_count,
    wrap_rows,
)
from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.operators.ranking import get_max_count, rank_rows
from clicksieve.storage.scratch import materialize

# Each tree node passes at most 1 / _FAN_IN of its row capacity to its parent.
_FAN_IN = 32
_ROWS_PER_ARRAY = 1 << 16
_TOLERANCE = 1e-9


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources_df = documents.select("source").distinct()
    ranked_df = rank_rows(sources_df, [], [col("source").asc_nulls_last()], "position")
    weight = lit([float(w) for w in weight_cycle])[
        ((col("position") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    node_rows: int = 4096,
) -> DataFrame:
    """Compute each document's copy count so that every ``source`` meets its target word count.

    The word budget is ``share`` of all words, allocated in proportion to ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed to the other sources by weight.

    Returns ``doc_id, source, size, source_size, target, copies`` for every row. A null source is
    treated as a regular source. Sources without a weight and documents without words get no copies.
    Rows with the same ID, source and text are rounded together and split their copies evenly. The
    result depends only on the rows and the parameters, not on row order or partitioning.
    """
    units_df = _compute_copy_counts(
        documents, weights, share, max_copies, seed, node_rows
    )
    expanded_df = _replicate_rows(units_df, col("n_rows"))
    copies = expr("(copies + copy) div n_rows").alias("copies")
    return expanded_df.select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    node_rows: int = 4096,
) -> DataFrame:
    """Resample the documents according to :func:`plan_mix`, adding a zero-based ``copy`` index.

    Among rows with the same ID, source and text, an arbitrary one supplies the other columns.
    """
    units_df = _compute_copy_counts(
        documents, weights, share, max_copies, seed, node_rows
    )
    selected_df = units_df.filter(col("copies") > 0).select("unit", "copies")
    joined_df = (
        wrap_rows(documents, unit=_document_key())
        .dropDuplicates(["unit"])
        .join(selected_df, "unit")
    )
    return unwrap_rows(_replicate_rows(joined_df, col("copies")), copy=col("copy"))


def _document_key() -> Column:
    return fingerprint(col("doc_id"), col("source"), col("text"))


def _compute_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
    seed: int,
    node_rows: int,
) -> DataFrame:
    """Return one row per distinct document, with its input ``n_rows`` and total ``copies``."""
    if share < 0 or max_copies < 1 or node_rows < 2 * _FAN_IN:
        raise ValueError(
            f"need share >= 0, max_copies >= 1 and node_rows >= {2 * _FAN_IN}"
        )
    sizes_df = documents.select(
        _document_key().alias("unit"),
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
    )
    units_df = materialize(
        sizes_df.groupBy(*sizes_df.columns).agg(count("*").alias("n_rows"))
    )
    targets_df = _compute_source_targets(units_df, weights, share, max_copies)

    sampling_rate = least(col("target") / col("source_size"), lit(max_copies))
    pending_df = null_safe_join(units_df, targets_df, ["source"]).withColumns(
        {
            "copies": when(col("size") > 0, col("n_rows") * sampling_rate).otherwise(
                0.0
            ),
            "lot": xxhash64(lit(seed), "unit"),
        }
    )
    is_integer = col("copies") == floor("copies")
    max_units = get_max_count(targets_df, "n_units")
    rounded_dfs = []
    units_per_node = node_rows
    while True:
        # Each node at this tree level covers up to ``units_per_node`` documents of one source.
        nodes_df = pending_df.withColumn(
            "n_nodes", ceil(col("n_units") / units_per_node)
        )
        nodes_df = nodes_df.withColumn("node", pmod("lot", "n_nodes"))
        level_df = nodes_df.groupBy("source", "node").applyInArrow(
            lambda node: _pivotal_sample_node(node, node_rows // _FAN_IN - 1),
            nodes_df.schema,
        )
        if units_per_node >= max_units:
            return union_by_name(*rounded_dfs, level_df).withColumn(
                "copies", col("copies").cast("long")
            )
        level_df = materialize(level_df)
        rounded_dfs.append(level_df.filter(is_integer))
        pending_df = level_df.filter(~is_integer)
        units_per_node = units_per_node * _FAN_IN


def _compute_source_targets(
    units_df: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return ``source, n_units, source_size, target``, collecting only totals to the driver."""
    sizes_df = units_df.groupBy("source").agg(
        count("*").alias("n_units"),
        F.sum(col("size") * col("n_rows")).alias("source_size"),
    )
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources_df = materialize(null_safe_join(sizes_df, weights, ["source"], "left"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_target = (max_copies * col("source_size")).cast("double")

    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_target)
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            target = least(weight * words_per_weight, max_target)
            return sources_df.select(
                "source", "n_units", "source_size", target.alias("target")
            )
        words_per_weight = next_words_per_weight


def _pivotal_sample_node(node: pa.Table, n_deferred: int) -> pa.Table:
    """Round a node's copy counts in descending size order, so the leftover document is small.

    A non-root node defers ``n_deferred`` random documents so that its parent has small documents to
    process last. The root rounds the final fraction with a Bernoulli draw.
    """
    node = node.sort_by("lot")
    n_nodes = node["n_nodes"][0].as_py()
    rng = np.random.default_rng([n_nodes, node["lot"][0].as_py() % 2**64])
    sizes = node["size"].to_numpy()
    copies = node["copies"].to_numpy()
    integer_parts = np.floor(copies + _TOLERANCE)
    fractions = np.where(
        copies - integer_parts > _TOLERANCE, copies - integer_parts, 0.0
    )

    candidates = np.flatnonzero(fractions)[n_deferred if n_nodes > 1 else 0 :]
    candidates = candidates[np.argsort(-sizes[candidates], kind="stable")]
    pivot = None
    for candidate, draw in zip(candidates, rng.random(len(candidates)), strict=True):
        if pivot is not None:
            fractions[pivot], fractions[candidate] = _pivotal_step(
                fractions[pivot],
                sizes[pivot],
                fractions[candidate],
                sizes[candidate],
                draw,
            )
        if pivot is None or not 0 < fractions[pivot] < 1:
            pivot = candidate if 0 < fractions[candidate] < 1 else None
    if n_nodes == 1 and pivot is not None:
        fractions[pivot] = rng.random() < fractions[pivot]
    return node.set_column(
        node.schema.get_field_index("copies"), "copies", [integer_parts + fractions]
    )


def _pivotal_step(
    a: float, a_size: int, b: float, b_size: int, draw: float
) -> tuple[float, float]:
    """Randomly shift mass between two fractions until one is 0 or 1, preserving expected values."""
    to_a = min((1 - a) * a_size, b * b_size)
    to_b = min(a * a_size, (1 - b) * b_size)
    delta = to_a if draw * (to_a + to_b) < to_b else -to_b
    return _snap_to_integer(a + delta / a_size), _snap_to_integer(b - delta / b_size)


def _snap_to_integer(fraction: float) -> float:
    return (
        float(round(fraction))
        if abs(fraction - round(fraction)) < _TOLERANCE
        else fraction
    )


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` (> 0) times with a ``copy`` index, chunking to bound array size."""
    chunk_starts = sequence(lit(0), n_copies - 1, lit(_ROWS_PER_ARRAY))
    copy_indices = sequence(
        "first_copy", least(col("first_copy") + _ROWS_PER_ARRAY, n_copies) - 1
    )
    return df.withColumn("first_copy", explode(chunk_starts)).withColumn(
        "copy", explode(copy_indices)
    )
