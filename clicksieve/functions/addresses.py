"""Convert IP addresses to and from bit strings, so networks can be matched by prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    repeat,
    replace,
    split,
    substring,
    transform,
    when,
)

IPV4_BITS = 32

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_HEX_GROUPS = f"(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{0,7}})?"


def ip_to_bits(ip: Column) -> Column:
    """Parse an IP address into a string of 32 or 128 bits, or null if it is invalid.

    IPv4 is dotted decimal without leading zeros. IPv6 is hexadecimal groups, with ``::`` allowed.
    """

    def groups_to_bits(groups: Column, base: int, width: int) -> Column:
        padded = transform(groups, lambda group: lpad(conv(group, base, 2), width, "0"))
        return concat_ws("", padded)

    n_omitted_groups = 8 - regexp_count(ip, lit(_HEX_GROUP))
    has_valid_group_count = when(ip.contains("::"), n_omitted_groups > 0).otherwise(
        n_omitted_groups == 0
    )
    is_v4 = ip.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")
    is_v6 = ip.rlike(rf"\A{_HEX_GROUPS}(?:::{_HEX_GROUPS})?\z") & has_valid_group_count
    expanded = replace(ip, lit("::"), repeat(lit(":0:"), n_omitted_groups))
    v6_groups = regexp_extract_all(expanded, lit(_HEX_GROUP), 0)
    return when(is_v4, groups_to_bits(split(ip, r"\."), 10, 8)).when(
        is_v6, groups_to_bits(v6_groups, 16, 16)
    )


def bits_to_ip(bits: Column) -> Column:
    """Format a bit string as dotted-decimal IPv4 or fully expanded lowercase IPv6."""

    def split_groups(n_groups: int, width: int, base: int) -> list[Column]:
        return [
            conv(substring(bits, 1 + i * width, width), 2, base)
            for i in range(n_groups)
        ]

    v4 = concat_ws(".", *split_groups(4, 8, 10))
    v6 = lower(
        concat_ws(":", *(lpad(group, 4, "0") for group in split_groups(8, 16, 16)))
    )
    return when(length(bits) == IPV4_BITS, v4).when(bits.isNotNull(), v6)
