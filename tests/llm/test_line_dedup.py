import random

import pytest

from clicksieve.llm.line_dedup import remove_repeated_lines
from tests.compare import tuples
from tests.llm.corpus import (
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def reference_line_dedup(texts, width):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        non_blank = [i for i, line in enumerate(lines) if split_words(line)]
        removed = set()
        for indices in zip(
            *(non_blank[offset:] for offset in range(width)), strict=False
        ):
            window = tuple(lines[i] for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, deduped_text, len(non_blank), len(removed.intersection(non_blank))


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference(spark, width):
    rng = random.Random(width)
    lines = [*"abcdefgé", "a ", "", " \r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(200)]
    texts += [f"own {n}\nhome\nabout\ncontact\nend {n}" for n in range(100)]
    texts.append("\n".join([generate_text(1, 30_000, 3)] * 2))
    result_df = remove_repeated_lines(documents(spark, enumerate(texts)), width)
    assert tuples(result_df) == list(reference_line_dedup(texts, width))


def test_merges_overlapping_windows_and_keeps_lines_in_lowest_doc_id(spark):
    df = documents(spark, [(7, "x\na\nb\n\nc\nd\ny\na\nb"), (3, "a\nb\nc\nd")])
    actual = tuples(remove_repeated_lines(df))
    assert actual == [(3, "a\nb\nc\nd", 4, 0), (7, "x\ny\na\nb", 8, 4)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, None),
        (7, ""),
        (None, None),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "row", "cuts", "document", "n_lines"
    )
    assert tuples(remove_repeated_lines(df), "doc_id", "text", "n_lines", "cuts") == [
        (None, None, 0, "cuts"),
        (None, "", 3, "cuts"),
        *[(5, "a\nb\nc", 3, "cuts")] * 2,
        (6, None, 0, "cuts"),
        (7, "", 0, "cuts"),
    ]
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
