import random
from collections import Counter

import pytest

from clicksieve.llm.quality import QualityRule, evaluate_quality
from tests.compare import collect_rows, tuples
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def reference_quality_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n ",
        "a b",
        "a a a a",
        "ab c d a bc d",
        generate_text(1, 100_000, 9),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = tuples(evaluate_quality(documents(spark, enumerate(texts))), *columns)
    assert actual == [
        (i, *reference_quality_counts(text)) for i, text in enumerate(texts)
    ]


def test_each_rule_rejects_only_its_target_defect(spark):
    # The low-quality texts are synthetic test data.
    lines = generate_text(2, 100, 10).split("\n")
    cases = {
        "": generate_text(1, 50),
        "too_short": generate_text(1, 49),
        "repeated_phrases": " ".join([generate_text(1, 30)] * 2),
        "word_length": " ".join(
            w if len(w) < 4 else w * 4 for w in generate_text(1, 80).split()
        ),
        "symbols": generate_text(1, 80) + " " + "#" * 9,
        "few_stop_words": " ".join(generate_words(random.Random(1), 80)),
        "repeated_lines": "\n".join(f"{line}\nmenu\nmenu" for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    result_df = evaluate_quality(documents(spark, enumerate(cases.values())))
    expected = [(i, [rule] if rule else [], not rule) for i, rule in enumerate(cases)]
    assert tuples(result_df, "doc_id", "failed_rules", "kept") == expected


def test_supports_custom_rules_and_stop_words(spark):
    rules = [QualityRule("foreign", "n_stop_words", per="n_words", least=0.5)]
    df = documents(spark, enumerate(["Och hund", "the dog", None]))
    assert tuples(evaluate_quality(df, rules, ["och"]), "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, True),
    ]
    with pytest.raises(ValueError, match="must be stated"):
        QualityRule("unknown", "n_pictures")


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = documents(
        spark, [(None, None), (1, generate_text(1, 60)), (1, generate_text(1, 60))]
    )
    actual = collect_rows(
        evaluate_quality(
            with_conflicting_columns(df, "kept", "N_WORDS", "tokens", "a.b")
        )
    )
    assert [
        (row["doc_id"], row["n_words"], row["kept"], row["a.b"]) for row in actual
    ] == [
        (None, 0, False, "a.b"),
        *[(1, 60, True, "a.b")] * 2,
    ]
    assert evaluate_quality(documents(spark, [])).isEmpty()
