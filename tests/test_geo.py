"""Address lookup in a dirty range table, checked against a direct search."""

import random

from pyspark.sql import Row

from coursepulse.functions.logline import ip_number
from coursepulse.operators.geo import CityLocator, flatten_ranges

RANGE_SCHEMA = "ip_start BIGINT, ip_end BIGINT, city STRING, province STRING"


def _n(ip):
    a, b, c, d = (int(x) for x in ip.split("."))
    return a * 16777216 + b * 65536 + c * 256 + d


def _lookup(ranges, number):
    """Direct search: narrowest usable range, then greatest start, then least city."""
    if number is None:
        return "unknown"
    hits = [r for r in ranges if r[0] <= r[1] and r[0] <= number <= r[1]]
    if not hits:
        return "unknown"
    hits.sort(key=lambda r: (r[1] - r[0], -r[0], r[2] is None, r[2] or ""))
    return hits[0][2] if hits[0][2] is not None else "unknown"


def test_range_edges(spark):
    ranges = [(_n("10.0.0.0"), _n("10.0.0.255"), "A", None), (_n("10.0.2.0"), _n("10.2.0.9"), "B", None),
              (_n("255.255.255.0"), _n("255.255.255.255"), "C", None)]
    addresses = {"10.0.0.0": "A", "10.0.0.255": "A", "10.0.2.0": "B", "10.1.7.7": "B", "10.2.0.9": "B",
                 "255.255.255.255": "C", "10.0.1.0": "unknown", "10.2.0.10": "unknown", "10.0.0.512": "unknown",
                 "10.0.0": "unknown", "::1": "unknown", "-": "unknown", "010.0.0.1": "unknown", "": "unknown"}
    rows = spark.createDataFrame([Row(ip=k) for k in addresses])
    got = {r.ip: r.city for r in CityLocator(spark.createDataFrame(ranges, RANGE_SCHEMA)).locate(rows).collect()}
    expected = dict(addresses)
    expected["010.0.0.1"] = "A"  # four groups of 1 to 3 digits: leading zeros are allowed
    assert got == expected


def test_overlaps_inversions_and_null_cities_match_direct_search(spark):
    rng = random.Random(11)
    ranges = []
    for _ in range(60):
        start = rng.randrange(0, 1 << 20)
        width = rng.choice([0, 1, 5, 300, 70000, 200000])
        city = rng.choice(["x", "y", "z", None, "x "])
        ranges.append((start, start + width, city, None))
    ranges.append((5000, 10, "inverted", None))
    ranges.append(ranges[0])  # an identical repeated row
    numbers = [rng.randrange(0, 1 << 20) for _ in range(800)] + [r[0] for r in ranges] + [r[1] for r in ranges]
    ips = [f"{n >> 24}.{(n >> 16) & 255}.{(n >> 8) & 255}.{n & 255}" for n in numbers]
    df = spark.createDataFrame(ranges, RANGE_SCHEMA)
    located = CityLocator(df).locate(spark.createDataFrame([Row(ip=ip) for ip in ips]))
    for r in located.collect():
        assert r.city == _lookup(ranges, _n(r.ip)), r.ip


def test_flattened_ranges_are_disjoint_maximal_and_agree(spark):
    ranges = [(0, 100, "a", None), (10, 20, "b", None), (21, 30, "a", None), (50, 60, None, None),
              (101, 200, "a", None), (300, 250, "c", None), (400, 500, "d", None), (400, 500, "c", None)]
    flat = sorted(tuple(r) for r in flatten_ranges(spark.createDataFrame(ranges, RANGE_SCHEMA)).collect())
    assert flat == [(0, 9, "a"), (10, 20, "b"), (21, 49, "a"), (61, 200, "a"), (400, 500, "c")]
    for a, b in zip(flat, flat[1:]):
        assert a[1] < b[0]
        assert not (a[1] + 1 == b[0] and a[2] == b[2])


def test_ip_number(spark):
    rows = spark.createDataFrame([Row(ip="1.2.3.4"), Row(ip="256.1.1.1"), Row(ip="1.2.3"), Row(ip=None)])
    got = [r.n for r in rows.select(ip_number(rows.ip).alias("n")).collect()]
    assert got == [16909060, None, None, None]


def test_lookup_is_broadcast_and_keeps_rows(spark):
    ranges = spark.createDataFrame([(0, 10, "a", None), (5, 7, "b", None)], RANGE_SCHEMA)
    rows = spark.createDataFrame([Row(ip="0.0.0.6")] * 3 + [Row(ip="x")])
    located = CityLocator(ranges).locate(rows)
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert sorted(r.city for r in located.collect()) == ["b", "b", "b", "unknown"]
