"""Join and union helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Approximate number of left rows per key that one task handles in a many-to-many join.
TILE_ROWS = 256
# The Bloom filter uses ten bits per key, clamped to 2^12 to 2^21 blocks of six words. It is
# broadcast in pages of eight blocks, which takes 1.5 bytes per key and at most 120 MB.
_BITS_PER_KEY = 10
_FEWEST_BLOCKS = 1 << 12
_FILTER_BITS = 21
_BLOCK_WORDS = 6
_PAGE_BLOCKS = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping one copy of the join keys.

    Nulls must match because the no-click group has a null URL. This also protects against hot keys:
    Spark splits a skewed partition only if the join has its own shuffles, and a null-safe join
    never shares its partitioning with an adjacent aggregation. Spark broadcasts a side only if it
    is below the session's broadcast threshold.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    right_aliases = {key: f"right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def flag_users(rows: DataFrame, users: DataFrame, name: str) -> DataFrame:
    """Add a boolean column indicating whether each row's ``user_id`` occurs in ``users``."""
    flags = users.select("user_id").distinct().withColumn(name, lit(True))
    return null_safe_join(rows, flags, ["user_id"], "left").fillna({name: False})


def flag_users_without_shuffle(
    log: DataFrame, users: DataFrame, name: str
) -> DataFrame:
    """Like :func:`flag_users`, for a log so large that two scans cost less than a full shuffle."""
    probed = _add_bloom_flag(log, users.select("user_id"))
    non_matches = probed.filter(~col("maybe")).withColumn(name, lit(False))
    return non_matches.unionByName(
        flag_users(probed.filter("maybe"), users, name)
    ).drop("maybe")


def semi_join(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join a large table with ``wanted``, using all columns of ``wanted`` as join keys.

    Prefilters with a Bloom filter unless Spark estimates that ``wanted`` can be broadcast.
    """
    if not _is_broadcastable(wanted):
        rows = bloom_filter_rows(rows, wanted)
        wanted = wanted.distinct()
    return null_safe_join(rows, wanted, wanted.columns, "semi")


def bloom_filter_rows(
    rows: DataFrame, wanted: DataFrame, n_keys: int | None = None
) -> DataFrame:
    """Return the :func:`semi_join` result plus a few false positives, without shuffling ``rows``.

    The filter is sized for ``n_keys`` keys; if that is omitted, ``wanted`` is counted.
    """
    return _add_bloom_flag(rows, wanted, n_keys).filter("maybe").drop("maybe")


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass :func:`bloom_filter_rows` and those that do not."""
    probed = _add_bloom_flag(rows, wanted)
    return probed.filter("maybe").drop("maybe"), probed.filter("NOT maybe").drop(
        "maybe"
    )


def _is_broadcastable(table: DataFrame) -> bool:
    """Check the plan's size estimate against the broadcast threshold without running a job."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _add_bloom_flag(
    rows: DataFrame, wanted: DataFrame, n_keys: int | None = None
) -> DataFrame:
    """Add a ``maybe`` column that is false only for rows that definitely do not match ``wanted``.

    Tens of millions of keys are too many to broadcast, but a split-block Bloom filter has bounded
    size. Each key sets one bit in every word of one block. The false positive rate is about 1%
    until the filter reaches its maximum size, and about 3% at 100 million keys. Spark's own runtime
    filter does not apply: it is built only from a small side with a selective predicate.
    """
    n_bits = (wanted.count() if n_keys is None else n_keys) * _BITS_PER_KEY
    n_blocks = min(
        max(n_bits // (64 * _BLOCK_WORDS), _FEWEST_BLOCKS), 1 << _FILTER_BITS
    )
    probed = _add_bloom_block(rows, wanted.columns, n_blocks)
    probed = probed.join(broadcast(_filter_pages(wanted, n_blocks)), "key_page", "left")
    all_bits_set = " AND ".join(
        f"(key_words[key_block * {_BLOCK_WORDS} + {n}] & {_bloom_mask_sql(n)}) != 0"
        for n in range(_BLOCK_WORDS)
    )
    return probed.select(
        *rows.columns, expr(f"coalesce({all_bits_set}, false) AS maybe")
    )


def _filter_pages(wanted: DataFrame, n_blocks: int) -> DataFrame:
    """Build the non-empty Bloom filter pages, each with the ``key_words`` of all its blocks."""
    mask_exprs = (f"{_bloom_mask_sql(n)} AS bit{n}" for n in range(_BLOCK_WORDS))
    key_masks = _add_bloom_block(wanted, wanted.columns, n_blocks).selectExpr(
        "key_page", "key_block", *mask_exprs
    )
    words_sql = ", ".join(
        f"bit_or(if(key_block = {block}, bit{n}, 0L))"
        for block in range(_PAGE_BLOCKS)
        for n in range(_BLOCK_WORDS)
    )
    return key_masks.groupBy("key_page").agg(expr(f"array({words_sql}) AS key_words"))


def _add_bloom_block(rows: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    """Add the hash of the keys, and the page and in-page block derived from its upper bits."""
    block = shiftrightunsigned("key_digest", 6 * _BLOCK_WORDS) * n_blocks
    block = shiftright(block, 64 - 6 * _BLOCK_WORDS)
    # Avoid division: it is nullable, so Spark would infer a filter and not reuse upstream shuffles.
    return rows.select("*", xxhash64(*keys).alias("key_digest")).select(
        "*",
        shiftright(block, _PAGE_BLOCKS.bit_length() - 1).alias("key_page"),
        block.bitwiseAND(_PAGE_BLOCKS - 1).cast("int").alias("key_block"),
    )


def _bloom_mask_sql(word: int) -> str:
    return f"(1L << int((key_digest >> {6 * word}) & 63))"


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run a many-to-many inner join on non-null keys, salting large keys across tasks.

    Spark detects skew by input bytes, and so misses keys whose *output* is large. Here each key's
    left rows are hashed into tiles (salt buckets), and its right rows are replicated to every tile.
    Both sides must carry the key's approximate row count in the column named by ``size``.
    """
    n_tiles = ceil(col(size) / TILE_ROWS)
    join_keys = [*keys, size, "tile"]
    left = left.withColumn("tile", pmod(xxhash64(*left.columns), n_tiles))
    right = right.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    return repartition_for_fan_out(left, *join_keys).join(right, join_keys)


def repartition_for_fan_out(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition ahead of a fan-out, with an explicit partition count so AQE will not coalesce."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def spread(df: DataFrame, by: str) -> DataFrame:
    """Repartition a scan with too few input splits so expensive per-row work uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, by)
    )
