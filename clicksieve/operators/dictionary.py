"""Map between query texts and query IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicksieve.functions.hashing import text_id
from clicksieve.operators.joins import null_safe_join


def build_query_dictionary(df: DataFrame) -> DataFrame:
    """Return each distinct ``query_text`` with its ``query_id``."""
    return (
        df.select("query_text").distinct().withColumn("query_id", text_id("query_text"))
    )


def decode_queries(
    df: DataFrame, dictionary: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Look up the query text for ``id_col`` and add it as ``text_col``; unknown IDs yield null."""
    lookup = dictionary.select(
        col("query_id").alias(id_col), col("query_text").alias(text_col)
    )
    return null_safe_join(df, lookup, [id_col], "left")
