"""Test IP blocklists against a recursive subnet-splitting reference. The small log is synthetic."""

import ipaddress
import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from clicksieve.functions.addresses import ip_to_bits, bits_to_ip
from clicksieve.operators.blocklist import build_ip_blocklist
from clicksieve.queries import bots, bots_sql
from tests.builders import make_df, log, make_request, users
from tests.compare import run_sql, tuples

VALID_IPS = [
    "0.0.0.0",
    "255.249.199.9",
    "::",
    "::1",
    "A::",
    "1:2:3:4:5:6:7::",
    "1:02:3:4:5:6:7:Ff",
]
INVALID_IPS = [
    None,
    "",
    "1.2.3",
    "1.2.3.256",
    "1.2.3.04",
    "1.2.3.4\n",
    " 1.2.3.4",
    "١.2.3.4",
]
INVALID_IPS += [
    ":::",
    "1::2::3",
    "1:2:3:4:5:6:7",
    "1:2:3:4::5:6:7:8",
    "12345::",
    ":1::",
    "::1%0",
]
INVALID_IPS += ["::ffff:1.2.3.4", "1:" * 5000]


def reference_blocklist(ip_usage: list[tuple]) -> list[tuple]:
    """Build the expected blocklist from ``(ip, user, is_bot, n_requests)`` tuples."""

    def group_by_subnet(rows: list[tuple], prefix_len: int) -> list[list[tuple]]:
        networks = defaultdict(list)
        for row in rows:
            networks[ipaddress.ip_network((row[0], prefix_len), strict=False)].append(
                row
            )
        return list(networks.values())

    def find_bot_prefixes(rows: list[tuple], prefix_len: int) -> list[tuple]:
        addresses, user_ids, bot_flags, counts = zip(*rows, strict=True)
        is_host = prefix_len == addresses[0].max_prefixlen
        if all(bot_flags) and (
            is_host or len(group_by_subnet(rows, prefix_len + 1)) == 2
        ):
            base_address = ipaddress.ip_network(
                (addresses[0], prefix_len), strict=False
            ).network_address
            return [
                (
                    base_address.exploded,
                    prefix_len,
                    len(set(addresses)),
                    len(set(user_ids)),
                    sum(counts),
                )
            ]
        if is_host or not any(bot_flags):
            return []
        return [
            prefix
            for subnet in group_by_subnet(rows, prefix_len + 1)
            for prefix in find_bot_prefixes(subnet, prefix_len + 1)
        ]

    by_prefix_len = defaultdict(list)
    for ip, *fields in ip_usage:
        try:
            address = ipaddress.ip_address(ip)
        except ValueError:
            continue
        if address.version == 4 or not {".", "%"} & set(ip):
            by_prefix_len[16 if address.version == 4 else 48].append((address, *fields))
    blocks = (
        (rows, prefix_len)
        for prefix_len, group in by_prefix_len.items()
        for rows in group_by_subnet(group, prefix_len)
    )
    return sorted(prefix for block in blocks for prefix in find_bot_prefixes(*block))


def test_valid_ips_are_normalized_and_invalid_ips_are_null(spark):
    ips_df = make_df(spark, "ip string", zip(VALID_IPS + INVALID_IPS))
    actual = dict(tuples(ips_df.withColumn("text", bits_to_ip(ip_to_bits(col("ip"))))))
    expected = {ip: ipaddress.ip_address(ip).exploded for ip in VALID_IPS}
    assert actual == expected | dict.fromkeys(INVALID_IPS)


def test_blocklist_matches_hand_computed_example(spark):
    ips_by_user = {
        "bot": [
            "10.0.0.1",
            "10.0.0.6",
            "10.0.0.9",
            "10.0.0.8",
            "10.1.0.0",
            "a00::1",
            "unknown",
        ],
        "other bot": [
            "10.0.0.6",
            "10.0.0.6",
            "10.1.255.0",
            "0A00:0::0001",
            "a00:0:0:8000::",
        ],
        "person": ["10.0.0.8", "a01::"],
    }
    requests_df = log(
        spark,
        (make_request(user, ip=ip) for user, ips in ips_by_user.items() for ip in ips),
    )
    assert tuples(
        build_ip_blocklist(requests_df, users(spark, ["bot", "other bot", "bot"]))
    ) == [
        ("0a00:0000:0000:0000:0000:0000:0000:0000", 48, 2, 2, 3),
        ("10.0.0.0", 29, 2, 2, 4),
        ("10.0.0.9", 32, 1, 1, 1),
        ("10.1.0.0", 16, 2, 2, 2),
    ]
    assert build_ip_blocklist(requests_df, users(spark, [])).isEmpty()


def test_blocklist_matches_reference_on_dense_networks(spark):
    rng = random.Random(0)
    ips = [f"10.{rng.randrange(3)}.{rng.randrange(2)}.{n % 256}" for n in range(600)]
    ips += [f"2001:db8:{n % 3}:{n % 4:x}::{rng.randrange(99):X}" for n in range(600)]
    counts = Counter((ip, rng.choice([*"abcdefg", "person"])) for ip in ips)
    requests_df = log(
        spark, (make_request(user, ip=ip) for ip, user in counts.elements())
    )
    expected = reference_blocklist(
        [(ip, user, user != "person", n) for (ip, user), n in counts.items()]
    )
    assert tuples(build_ip_blocklist(requests_df, users(spark, "abcdefg"))) == expected


def test_blocklist_matches_reference_on_stored_log(spark, data_dir, tmp_path):
    ip_usage = [tuple(row.values()) for row in run_sql(bots_sql.ADDRESS_USES, data_dir)]
    actual = tuples(bots.build_address_blocklist(spark, data_dir, output=str(tmp_path)))
    assert actual and actual == reference_blocklist(ip_usage)
    assert tuples(spark.read.parquet(str(tmp_path / "blocklist"))) == actual
