"""Hash and deduplicate per-user sets of items, such as queries or groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, xxhash64

from clicksieve.operators.joins import null_safe_join


def compute_set_signatures(user_items: DataFrame, item_col: str) -> DataFrame:
    """Compute each user's ``set_size`` and a ``signature`` shared by users with identical sets.

    ``user_items`` holds distinct ``(user_id, item_col)`` rows. The signature is a 128-bit digest
    that is aggregated incrementally, so no set is ever collected in one place. Each item also flips
    one bit of ``parities``, so the Hamming distance between two sets' parities is a lower bound on
    the number of items in which they differ.
    """
    digest_halves = (
        bit_xor(xxhash64(lit(half), item_col)).alias(half) for half in ("high", "low")
    )
    return user_items.groupBy("user_id").agg(
        count("*").alias("set_size"),
        struct(*digest_halves).alias("signature"),
        expr(f"bit_xor(1L << int(xxhash64(`{item_col}`) & 63))").alias("parities"),
    )


def deduplicate_sets(
    user_items: DataFrame, item_col: str, min_size: int = 2
) -> DataFrame:
    """Keep one representative user per distinct set, with the set's user count as ``weight``.

    Accounts in a botnet behave alike, so this reduces a botnet to a few users before any step that
    combines items.
    """
    representatives = (
        compute_set_signatures(user_items, item_col)
        .filter(col("set_size") >= min_size)
        .groupBy("signature", "set_size")
        .agg(F.min("user_id").alias("user_id"), count("*").alias("weight"))
    )
    return null_safe_join(user_items, representatives.drop("signature"), ["user_id"])
