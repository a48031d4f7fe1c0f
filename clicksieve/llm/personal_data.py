"""Detect and redact personally identifiable information (PII) and credentials.

A single Aho-Corasick pass over each text finds anchors such as at-signs, digits, URL schemes and
keywords. Starting from each anchor, a small parser finds the boundaries of a candidate and validates
it. Parsers never rescan text they have consumed, so runtime is linear in the text length. No shuffle
is required.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, when

from clicksieve.llm.batches import iter_text_chunks
from clicksieve.llm.columns import text_or_empty

# Character sets and patterns for each format. Texts are lowercased before parsing.
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_HEX_CHARS = frozenset(string.hexdigits)
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"']+")
_COLON_HEX = re.compile(r"[0-9a-f:]+")
_IBAN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?")
_ACCOUNT_NUMBER = re.compile(
    r"(?: (?:number|no|is)\b|[ .:#=]){1,6}+([0-9](?:[ -]?[0-9])*+)"
)
_ASSIGNED_VALUE = re.compile(r"[\"']? {0,3}[:=] {0,3}[\"']?([^\s\"',;]+)")
_KEY_BODY = re.compile(r"[a-z0-9_-]+")


class _Candidate(NamedTuple):
    """The span a parser consumed and whether it passed validation."""

    start: int
    end: int
    valid: bool


def _parse_email(text: str, at: int, after: int, floor: int) -> _Candidate | None:
    start = _expand_left(text, at, floor, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, after)
    return _Candidate(start, domain.end(), True) if domain and start < at else None


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> _Candidate:
    match = _DOTTED_QUAD.match(text, at)
    if not match:
        return _Candidate(at, _DIGITS.match(text, at).end(), False)
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return _Candidate(
        at, match.end(), all(len(octet) < 4 and int(octet) <= 255 for octet in octets)
    )


def _parse_card(text: str, at: int, after: int, floor: int) -> _Candidate:
    match = _DIGIT_GROUPS.match(text, at)
    digits = _extract_digits(match[0])
    return _Candidate(at, match.end(), 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, at: int, after: int, floor: int) -> _Candidate | None:
    match = _PHONE_NUMBER.match(text, at)
    return match and _Candidate(
        at, match.end(), 10 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url(text: str, at: int, after: int, floor: int) -> _Candidate | None:
    match = _URL_REST.match(text, after)
    if not match:
        return None
    address = match[0].rstrip(".,;:!?)]")
    host = address.partition("/")[0].rpartition("@")[2]
    return _Candidate(at, after + len(address), bool(_DOMAIN.match(host)))


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> _Candidate:
    start = _expand_left(text, at, floor, _HEX_CHARS)
    end = _COLON_HEX.match(text, at).end()
    address = text[start:end]
    # Short forms such as "a::b" are more often scope operators than addresses.
    is_plausible = (
        _has_word_boundaries(text, start, end)
        and sum(map(bool, address.split(":"))) >= 3
    )
    try:
        return _Candidate(
            start, end, is_plausible and bool(ipaddress.IPv6Address(address))
        )
    except ValueError:
        return _Candidate(start, end, False)


def _parse_iban(text: str, at: int, after: int, floor: int) -> _Candidate | None:
    start = at - 2
    match = _IBAN.match(text, start) if start >= floor else None
    if not match:
        return None
    # Short words after a space-separated IBAN look like extra groups; use the checksum to find the end.
    for end in range(match.end(), start + 14, -1):
        compact = text[start:end].replace(" ", "")
        if (
            text[end - 1] != " "
            and len(compact) >= 15
            and _has_word_boundaries(text, start, end)
        ):
            if (
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            ):
                return _Candidate(start, end, True)
    return None


def _parse_account(text: str, at: int, after: int, floor: int) -> _Candidate | None:
    match = (
        _ACCOUNT_NUMBER.match(text, after)
        if _has_word_boundaries(text, at, after)
        else None
    )
    return match and _Candidate(
        *match.span(1), 6 <= len(_extract_digits(match[1])) <= 20
    )


def _parse_secret(text: str, at: int, after: int, floor: int) -> _Candidate | None:
    match = _ASSIGNED_VALUE.match(text, after)
    if not match:
        return None
    start = match.start(1)
    value = match[1].rstrip(".")
    return _Candidate(
        start, start + len(value), len(value) >= 8 and not value.isalpha()
    )


def _parse_access_key(text: str, at: int, after: int, floor: int) -> _Candidate | None:
    match = _KEY_BODY.match(text, after)
    return match and _Candidate(
        at,
        match.end(),
        len(match[0]) >= 16 and _has_word_boundaries(text, at, match.end()),
    )


def _expand_left(
    text: str, start: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


# Anchors and parser for each PII kind. A parser receives the text, the anchor's start (``at``) and
# end (``after``), and the end of the previous candidate of the same kind (``floor``).
_PARSERS: dict[
    str, tuple[list[str], Callable[[str, int, int, int], _Candidate | None]]
] = {
    "email": (["@"], _parse_email),
    "ip": (list(string.digits), _parse_ipv4),
    "card": (list(string.digits), _parse_card),
    "phone": (["+"], _parse_phone),
    "url": (["http://", "https://", "ftp://"], _parse_url),
    "ipv6": ([":"], _parse_ipv6),
    "iban": (list(string.digits), _parse_iban),
    "account": (
        ["account", "acct", "passport", "routing", "social security", "ssn"],
        _parse_account,
    ),
    "secret": (
        ["api_key", "api-key", "apikey", "passwd", "password", "secret", "token"],
        _parse_secret,
    ),
    "access_key": (["akia", "ghp_", "sk_live_", "xoxb-"], _parse_access_key),
}
PII_KINDS = tuple(_PARSERS)

_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of every PII match.

    Offsets are zero-based code points. Spans are sorted by start, then in ``PII_KINDS`` order.
    Within a kind, candidates are leftmost and non-overlapping, and a candidate that fails
    validation is discarded entirely. Spans of different kinds may overlap.

    - ``email``: a local part, an at-sign and a dotted domain.
    - ``ip``, ``ipv6``: four dotted octets up to 255; a valid address with three or more groups.
    - ``card``: 14 to 19 digits, optionally separated by single spaces or hyphens, that pass the
      Luhn check.
    - ``phone``: a plus sign and 10 to 15 digits with common separators.
    - ``url``: an HTTP(S) or FTP URL with a dotted host, including any embedded credentials.
    - ``iban``, ``account``: an IBAN with a valid checksum; a number after a keyword such as "SSN".
    - ``secret``, ``access_key``: a value assigned to a keyword such as "password"; a key with a
      known prefix.

    A null or empty text has no spans. Rows are processed independently, regardless of id.
    """

    @arrow_udf(_SPANS_DDL)
    def find_spans_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_anchor_automaton()
        for texts in iter_text_chunks(arrays):
            yield pa.array(
                [_find_spans(text, automaton) for text in texts.to_pylist()],
                _SPANS_ARROW_TYPE,
            )

    return documents.withColumn(
        "spans", find_spans_udf(make_valid_utf8(text_or_empty()))
    )


def redact(documents: DataFrame) -> DataFrame:
    """Add ``spans`` and replace each span in ``text`` with a placeholder such as ``<email>``.

    Overlapping spans are merged into the first span's placeholder. A null text stays null.
    """

    @arrow_udf(f"text string, spans {_SPANS_DDL}")
    def redact_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_anchor_automaton()
        result_type = pa.struct({"text": pa.string(), "spans": _SPANS_ARROW_TYPE})
        for texts in iter_text_chunks(arrays):
            scanned = (
                (text, _find_spans(text, automaton)) for text in texts.to_pylist()
            )
            yield pa.array(
                [(_mask_spans(text, spans), spans) for text, spans in scanned],
                result_type,
            )

    result = redact_udf(make_valid_utf8(text_or_empty()))
    text = when(col("text").isNotNull(), result["text"])
    return documents.withColumns({"text": text, "spans": result["spans"]})


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (anchors, parser) in _PARSERS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    # All formats are ASCII. Replace every other code point with a single "?" to preserve offsets.
    text = text.encode("ascii", "replace").lower().decode()
    spans, cursors = [], dict.fromkeys(PII_KINDS, 0)
    for last_index, (length, parsers) in automaton.iter(text):
        at = last_index + 1 - length
        for kind, parser in parsers:
            if at >= cursors[kind] and (
                candidate := parser(text, at, last_index + 1, cursors[kind])
            ):
                cursors[kind] = candidate.end
                if candidate.valid:
                    spans.append((kind, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
