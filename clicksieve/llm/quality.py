"""Flag low-quality documents using configurable threshold rules.

The rules compile to a single stateless ``select`` of built-in functions, with no shuffle and no
Python UDFs. The default rules are modeled on those in Rae et al. (2021), "Scaling Language
Models".
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clicksieve.llm.columns import has_word, bind_once, text_or_empty, words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_SYMBOLS = r"[#*$%&|<>]+"
_BULLET_LINE = r"^\s*[-*•‣◦▪]\s"
_ELLIPSES = ("...", "…")
_REPEAT_NGRAM_SIZE = 3
# A 2 GB text has fewer than 2^30 words, so a position fits in the low bits of a long, below a hash.
_POSITION_BITS = 30


@dataclass(frozen=True)
class QualityRule:
    """Require ``count``, or ``count / per``, to be between ``least`` and ``most``, inclusive.

    ``count`` and ``per`` must be in ``COUNT_COLUMNS``. A ratio with a zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.count not in COUNT_COLUMNS or self.per not in (None, *COUNT_COLUMNS):
            raise ValueError(
                f"rule {self.name!r} must be stated in terms of {COUNT_COLUMNS}"
            )

    def broken(self, counts: Column) -> Column:
        """Return a boolean column that is true where the ``counts`` struct violates the rule."""
        value = counts[self.count]
        if self.per:
            value = try_divide(value, counts[self.per])
        return coalesce(~value.between(self.least, self.most), lit(False))


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.01),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.5),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, the ``failed_rules`` names, and ``kept``, true if no rule failed.

    - ``word_chars`` counts the code points in words; ``n_symbols`` counts the characters ``#*$%&|<>``.
    - ``n_repeat_words`` counts the words covered by 3-grams that occur at least twice in the text.
    - Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts
      those that duplicate an earlier line.

    A null or empty text has all counts at zero, so it fails ``too_short``. Rows are evaluated
    independently, regardless of id. Runtime is O(n log n) in the text length. The default
    ``stop_words`` cover four languages; text in any other language fails ``few_stop_words`` unless
    you pass stop words for it.
    """

    def apply_rules(counts: Column) -> Column:
        failures = (when(rule.broken(counts), rule.name) for rule in rules)
        failed_rules = array_compact(array(*failures).cast("array<string>"))
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    # Unpack with ``inline`` so that a downstream filter on ``kept`` does not recompute the counts.
    quality_cols = inline(
        transform(
            array(_compute_quality_counts(text_or_empty(), stop_words)), apply_rules
        )
    )
    replaced_cols = {*COUNT_COLUMNS, "failed_rules", "kept"}
    return documents.drop(*replaced_cols).select("*", quality_cols)


def _compute_quality_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(tokenized: Column) -> Column:
        tokens = tokenized["tokens"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": octet_length(text) - octet_length(without_symbols),
            "n_stop_words": size(
                F.filter(tokens, lambda w: lower(w).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(*(column.alias(name) for name, column in counts.items()))

    without_symbols = regexp_replace(text, _SYMBOLS, "")
    lines = F.filter(split(text, "\n"), has_word)
    return bind_once(
        struct(words(text).alias("tokens"), lines.alias("lines")), build_counts
    )


def _ends_in_ellipsis(line: Column) -> Column:
    ends_ascii, ends_unicode = (
        rtrim(line, lit(" \t\r")).endswith(suffix) for suffix in _ELLIPSES
    )
    return ends_ascii | ends_unicode


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is much cheaper than sorting strings, so only n-grams that share a hash are
    sorted again and compared by their text.
    """
    offsets = range(_REPEAT_NGRAM_SIZE)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in offsets]

    def encode_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - _REPEAT_NGRAM_SIZE + 1, lit(0))
    )
    candidates = _filter_duplicates(
        transform(start_tokens, encode_key), lambda key: shiftright(key, _POSITION_BITS)
    )
    repeated = _filter_duplicates(
        transform(candidates, decode_key), lambda ngram: ngram["phrase"]
    )
    positions = transform(
        repeated, lambda ngram: array(*(ngram["start"] + i for i in offsets))
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return bind_once(sort_array(items), keep_adjacent_duplicates)
