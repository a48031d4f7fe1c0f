"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicksieve.llm.queries import TOKENIZER_FILE
from tests.builders import make_df

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si tö vu wé".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the library's definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random words of two to four syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def generate_text(seed: int, n_words: int, words_per_line: int = 1_000_000) -> str:
    """Generate text in lines of ``words_per_line`` words, with every fourth word a stop word."""
    rng = random.Random(seed)
    words = generate_words(rng, n_words)
    words[::4] = rng.choices(["the", "of", "and", "to"], k=len(words[::4]))
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns containing their own name, to test collisions with an operator's columns."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def tokenizer_path() -> Path:
    """Return the path to the public byte-level tokenizer file."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
