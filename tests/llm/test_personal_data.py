"""All addresses, numbers and credentials in this file are synthetic test data."""

import random
import re

from clicksieve.llm.personal_data import find_personal_data, redact
from tests.compare import tuples
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def luhn_checksum(digits):
    return (
        sum(
            sum(extract_digits(str(n * (1 + i % 2))))
            for i, n in enumerate(digits[::-1])
        )
        % 10
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda s: all(int(octet) <= 255 for octet in s.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 14 <= len(extract_digits(s)) <= 19
        and not luhn_checksum(extract_digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(extract_digits(s)) <= 15),
}


def find_spans_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    rows = tuples(
        find_personal_data(documents(spark, enumerate(texts))), "doc_id", "spans"
    )
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_basic_pii_types_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..+-- ()aZ_%é😀İ٣\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "a@b.c",
        "+1 (555) 010",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    actual = [
        [span for span in spans if span[0] in PATTERNS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [find_spans_with_regex(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(PATTERNS)


def test_additional_pii_types_have_exact_span_boundaries(spark):
    cases = [
        ("url", "see (", "https://ann:pw@example.org/a?b=1", ")."),
        ("ipv6", "from ", "2001:db8::8a2e:7334", ", again"),
        ("iban", "pay ", "BE68 5390 0754 7034", " now or never"),
        ("account", "My SSN is ", "000-12-3456", "."),
        ("account", "Account no.: ", "12345678", ""),
        ("secret", 'db_password = "', "n0t-a-real-one", '";'),
        ("access_key", "key ", "AKIA" + "EXAMPLE0" * 2, " here"),
    ]
    actual = collect_spans(
        spark, [prefix + value + suffix for _, prefix, value, suffix in cases]
    )
    for (kind, prefix, value, _), spans in zip(cases, actual, strict=True):
        assert (kind, len(prefix), len(prefix + value)) in spans


def test_near_matches_produce_no_false_positives(spark):
    texts = [
        generate_text(1, 5000),
        "at 10:30:15 call a::b or std::cafe",
        "BE69 5390 0754 7034",
        "the accountant 12345678 had the secret: happiness",
        "Slovakia_is_a_country_in_europe, http://localhost, 1.2.3.256, 4111111111111112, a@b",
    ]
    assert collect_spans(spark, texts) == [[]] * len(texts)


def test_runs_in_linear_time_on_adversarial_input(spark):
    fragments = [
        "1",
        "1.",
        "a",
        "a@",
        "+1",
        ":",
        "1 ",
        "token=",
        "http://",
        "ab12",
        "akia",
    ]
    actual = collect_spans(
        spark,
        [
            fragment * (200_000 // len(fragment)) + "\na@example.org"
            for fragment in fragments
        ],
    )
    assert all(spans[-1][0] == "email" for spans in actual)


def test_redaction_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, "😀 a@example.org, http://b@example.org/x!"), (1, "192.0.2.1")]
    rows += [(None, None), (2, "")]
    df = with_conflicting_columns(documents(spark, rows), "spans", "end")
    assert tuples(redact(df), "doc_id", "text", "end") == [
        (None, None, "end"),
        (1, "<ip>", "end"),
        (1, "😀 <email>, <url>!", "end"),
        (2, "", "end"),
    ]
    assert redact(documents(spark, [])).isEmpty()
