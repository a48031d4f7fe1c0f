import random
from collections import Counter

import pytest

from clicksieve.llm.substring_dedup import remove_repeated_passages
from tests.compare import tuples
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def reference_substring_dedup(texts, width):
    tokenized = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized, ngrams_by_doc, strict=True):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


def make_corpus_with_repeats(rng, width):
    boilerplate = generate_words(rng, width + 5)
    source = generate_words(rng, 30 * width)
    for i in range(240):
        start = rng.randrange(len(source))
        passage = [
            boilerplate,
            source[start : start + rng.randrange(2 * width)],
            (generate_words(rng, rng.randint(1, 5)) * 400)[
                : rng.choice([width + 2, 400])
            ],
            rng.choices("ab", [9, 1], k=2 * width),
        ][i % 4]
        prefix, suffix = (
            generate_words(rng, rng.randrange(2 * width)) for _ in range(2)
        )
        spaced_words = (
            word + rng.choice([" ", " ", "\n", " \t"])
            for word in prefix + passage + suffix
        )
        yield "".join(spaced_words)


@pytest.mark.parametrize(
    ("width", "bucket_strings"), [(35, 32_768), (35, 8), (8, 20), (1, 500)]
)
def test_matches_brute_force_ngram_dedup(spark, width, bucket_strings):
    texts = [
        *make_corpus_with_repeats(random.Random(width), width),
        *[generate_text(1, 90)] * 40,
    ]
    actual = remove_repeated_passages(
        documents(spark, enumerate(texts)), width, bucket_strings
    )
    actual = tuples(actual, "doc_id", "text", "n_words", "n_removed")
    assert [(split_words(text), *counts) for _, text, *counts in actual] == list(
        reference_substring_dedup(texts, width)
    )


def test_removes_both_occurrences_and_preserves_rest_of_long_text(spark):
    passage = " ".join(generate_words(random.Random(0), 35))
    filler = generate_text(1, 800_000)
    actual_df = remove_repeated_passages(
        documents(spark, [(1, f"{passage} {filler} {passage}")])
    )
    expected_ranges = [{"start": 0, "end": 35}, {"start": 800_035, "end": 800_070}]
    assert tuples(actual_df, "text", "removed") == [(f"{filler} ", expected_ranges)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, " x\ta b\nc  y\n"), (2, "A b c a b c"), (None, None), (3, "")]
    rows += [(None, "d e f")] * 2
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key", "covered", "n_words", "result"
    )
    assert tuples(
        remove_repeated_passages(docs_df, 3), "doc_id", "text", "n_words", "key"
    ) == [
        (None, None, 0, "key"),
        *[(None, "", 3, "key")] * 2,
        (1, " x\ty\n", 5, "key"),
        (2, "A b c ", 6, "key"),
        (3, "", 0, "key"),
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
