"""Aggregate bot IP addresses into CIDR prefixes that do not block any other user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    explode,
    expr,
    left,
    length,
    sequence,
    when,
)

from clicksieve.functions.addresses import IPV4_BITS, ip_to_bits, bits_to_ip
from clicksieve.operators.joins import flag_users, null_safe_join, bloom_filter_rows
from clicksieve.storage.scratch import materialize

# Including the address bit length in the key keeps IPv4 and IPv6 networks separate.
_NETWORK_KEYS = ("n_bits", "prefix")


def build_ip_blocklist(
    requests: DataFrame,
    bots: DataFrame,
    min_prefix_v4: int = 16,
    min_prefix_v6: int = 48,
) -> DataFrame:
    """Return the fewest prefixes that cover all bot-only addresses and no other observed address.

    Each blockable address is assigned to the widest allowed enclosing network that contains no
    protected address (one used by a non-bot). That network is then narrowed to the longest common
    prefix of its blockable addresses. Networks are matched by join key and never sorted, so a
    single network may contain any fraction of all addresses.

    Returns ``network, prefix_length, n_addresses, n_bots, n_requests``. Invalid addresses are
    ignored, and different representations of the same address are counted together.
    """
    n_bits = length("address")
    min_length = when(n_bits == IPV4_BITS, min_prefix_v4).otherwise(min_prefix_v6)

    def explode_prefixes(addresses: DataFrame, max_length: Column) -> DataFrame:
        exploded = addresses.withColumn(
            "length", explode(sequence(min_length, max_length))
        )
        return exploded.withColumns(
            {"n_bits": n_bits, "prefix": left("address", "length")}
        )

    ip_usage = flag_users(requests.groupBy("ip", "user_id").count(), bots, "is_bot")
    ip_usage = materialize(
        ip_usage.withColumn("address", ip_to_bits(col("ip"))).drop("ip")
    ).dropna()
    addresses = materialize(
        ip_usage.groupBy("address").agg(bool_and("is_bot").alias("blockable"))
    )
    candidates = explode_prefixes(addresses.filter("blockable"), n_bits)
    # Most protected addresses share no network with a bot, so drop them before the full explode.
    protected = addresses.filter("NOT blockable")
    for max_length in (min_length, n_bits):
        protected = bloom_filter_rows(
            explode_prefixes(protected, max_length), candidates.select(*_NETWORK_KEYS)
        )
    safe_networks = null_safe_join(
        candidates, protected.select(*_NETWORK_KEYS).distinct(), _NETWORK_KEYS, "anti"
    )
    widest_networks = safe_networks.groupBy("address", "n_bits").agg(
        F.min("prefix").alias("prefix")
    )
    return _narrow_prefixes(null_safe_join(ip_usage, widest_networks, ["address"]))


def _narrow_prefixes(blocked_usage: DataFrame) -> DataFrame:
    counts = {
        "n_addresses": count_distinct("address"),
        "n_bots": count_distinct("user_id"),
        "n_requests": F.sum("count"),
    }
    networks = blocked_usage.groupBy(*_NETWORK_KEYS).agg(
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
        *(count.alias(name) for name, count in counts.items()),
    )
    common_prefix_length = expr(
        "size(filter(sequence(1, n_bits), n -> left(lowest, n) = left(highest, n)))"
    )
    network = bits_to_ip(expr("rpad(left(lowest, prefix_length), n_bits, '0')"))
    narrowed = networks.withColumn("prefix_length", common_prefix_length)
    return narrowed.select(network.alias("network"), "prefix_length", *counts)
