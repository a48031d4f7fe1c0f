"""Column expressions for queries, URLs and IP addresses."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
)
from pyspark.sql.types import StringType

# Characters that are unsafe in a TSV field, with their percent-encodings. The percent sign is
# escaped first so that the escape sequences stay unambiguous.
_FIELD_ESCAPES = (
    ("%", "%25"),
    ("\t", "%09"),
    ("\n", "%0A"),
    ("\r", "%0D"),
    ("\N{BYTE ORDER MARK}", "%EF%BB%BF"),
)


def escape_field(text: Column) -> Column:
    """Percent-encode the characters that are unsafe in a TSV field."""
    for char, escaped in _FIELD_ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    return text


def unescape_field(text: Column) -> Column:
    """Decode a field escaped by :func:`escape_field`."""
    for char, escaped in reversed(_FIELD_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return text


def url_host(url: str) -> Column:
    """Extract the host from a URL, lowercasing ASCII letters only. The scheme is optional."""
    host = regexp_extract(url, r"(?s)^(?:.*?://)?([^/:?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ip_network(ip: str) -> Column:
    """Return the /24 network of a dotted IPv4 address. Other values are returned unchanged."""
    return regexp_replace(
        ip, r"\A((?:[0-9]{1,3}\.){2}[0-9]{1,3})\.[0-9]{1,3}\z", "$1.0/24"
    )


def _normalize_and_lowercase(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalized = [
        unicodedata.normalize("NFC", text).lower()
        for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)


def fold_query(query: str) -> Column:
    """Normalize a query's Unicode form, case and whitespace.

    Spark has no Unicode normalization, so that step runs in a Python UDF, once per distinct value
    in each Arrow batch. Apply it to aggregated rows rather than to the raw log.
    """
    lowercased = arrow_udf(_normalize_and_lowercase, StringType())(query)
    return trim(regexp_replace(lowercased, r"[ \t\r\n]+", " "))
