"""Client addresses as blocks: those that send too much, and logs in which no address stands alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.logline import ip_number_from_octets, ip_octets
from coursepulse.operators.sizing import broadcast_if_small
from coursepulse.plans.clean_log import clean_rows, over_clean_log
from coursepulse.schemas import CLEAN_COLUMNS
from coursepulse.sources.logstore import read_clean_log, write_clean_log
from coursepulse.sources.workspace import fresh_folder

PREFIXES = (32, 24, 16, 8)
BUSY_PERCENT = 1
SMALLEST_GROUP = 5


def block_text(block: Column, prefix: int) -> Column:
    """``a.b.c.d/prefix`` for a block given by its first address without the host bits."""
    first = F.shiftleft(block.cast("bigint"), 32 - prefix)
    octets = [F.shiftright(first, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.concat(F.concat_ws(".", *octets), F.lit(f"/{prefix}"))


def busy_blocks(rows: DataFrame, percent: float = BUSY_PERCENT) -> DataFrame:
    """``day, block, requests, own_requests``: the smallest address blocks that send ``percent`` of a day's ``rows``.

    ``rows`` needs ``day, ip``. Requests are counted for single addresses, then added up block by block; a block that is
    reported keeps its requests from counting again for those around it. Texts that are no IPv4 address count for the
    day only.
    """
    number = ip_number_from_octets(ip_octets(F.col("ip")))
    counts = rows.groupBy("day", number.alias("block")).agg(F.count("*").alias("requests")).checkpoint()  # the log is read once
    days = F.broadcast(counts.groupBy("day").agg(F.sum("requests").alias("all")))  # one row for each day
    level, found = counts.where("block is not null").withColumn("own", F.col("requests")), []
    for prefix, wider in zip(PREFIXES, (*PREFIXES[1:], None)):
        judged = level.join(days, "day").withColumn("busy", F.col("own") * 100 >= F.col("all") * percent)
        found.append(judged.where("busy").select("day", block_text(F.col("block"), prefix).alias("block"), "requests", F.col("own").alias("own_requests")))
        if wider:
            level = judged.groupBy("day", F.shiftright("block", prefix - wider).alias("block")).agg(
                F.sum("requests").alias("requests"), F.sum(F.when(F.col("busy"), 0).otherwise(F.col("own"))).alias("own"))
    return reduce(DataFrame.unionByName, found)


def busy_address_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Single addresses and /24, /16 and /8 blocks with 1 % of a day's requests, such as crawlers spread over many."""
    return busy_blocks(clean_rows(spark, folder, with_city=False))


def shared_blocks(addresses: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """What stands for the addresses of each city and /24 block, so that ``k`` or more share it.

    ``addresses`` holds the distinct ``city, number, text`` (``number`` null for texts that are no IPv4 address).
    Returns ``city, block`` (the /24 block, null for other texts), ``new_ip`` and ``new_city``. Blocks are widened to /16
    and /8, then to the whole city and at last to everything, each time only where fewer than ``k`` would share it.
    """
    groups = addresses.groupBy("city", F.shiftright("number", 8).alias("block")).agg(F.count("*").alias("n")).withColumns(
        {"new_ip": F.lit(None).cast("string"), "new_city": F.lit(None).cast("string"), "done": F.lit(False)}).checkpoint()
    for prefix in (24, 16, 8, 0):
        wide = F.shiftright("block", 24 - prefix) if prefix else F.lit(0)
        open_ = ~F.col("done") & (F.lit(not prefix) | F.col("block").isNotNull())
        sizes = groups.where(open_).groupBy(F.col("city").alias("_city"), wide.alias("_wide")).agg(F.sum("n").alias("_n")).where(F.col("_n") >= k)
        joined = groups.withColumn("_key", F.when(open_, wide)).join(sizes, (F.col("city") == F.col("_city")) & (F.col("_key") == F.col("_wide")), "left")
        now = F.col("_n").isNotNull()
        groups = joined.select(
            "city", "block", "n",
            F.when(now, block_text(wide, prefix) if prefix else F.lit(None)).otherwise(F.col("new_ip")).alias("new_ip"),
            F.when(now, F.col("city")).otherwise(F.col("new_city")).alias("new_city"), (F.col("done") | now).alias("done"))
    return groups.select("city", "block", "new_ip", "new_city")


def anonymous_rows(rows: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """Clean ``rows`` in which each pair of address block and city stands for ``k`` addresses or more.

    What is written on the way holds /24 blocks, never a single address.
    """
    numbered = rows.withColumn("_number", ip_number_from_octets(ip_octets(F.col("ip"))))
    once = numbered.select("city", F.col("_number").alias("number"), F.when(F.col("_number").isNull(), F.col("ip")).alias("text")).distinct()
    shared = broadcast_if_small(shared_blocks(once, k).withColumnsRenamed({"city": "_city", "block": "_block"}))
    told = numbered.join(shared, (F.col("city") == F.col("_city")) & F.shiftright("_number", 8).eqNullSafe(F.col("_block")), "left")
    return told.withColumns({"ip": F.col("new_ip"), "city": F.col("new_city")}).select(*CLEAN_COLUMNS)


def anonymous_clean_log(spark: SparkSession, folder: str, k: int = SMALLEST_GROUP) -> DataFrame:
    """The clean log to be passed on: addresses are widened only until each stands for at least ``k``."""
    path = fresh_folder(spark, "anonymous-log")
    write_clean_log(anonymous_rows(clean_rows(spark, folder), k), path)
    return read_clean_log(spark, path)


# DuckDB statements of the same queries.

_NUMBER = (
    "CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}') AND "
    "list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT))) <= 255 THEN "
    "list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END"
)
_SHOWN = "concat((b >> 24) & 255, '.', (b >> 16) & 255, '.', (b >> 8) & 255, '.', b & 255, '/', {})"
BUSY_ADDRESS_BLOCKS_DUCKDB = over_clean_log(
    f", r AS (SELECT day, {_NUMBER} AS n FROM clean), days AS (SELECT day, count(*) AS total FROM r GROUP BY day)"
    + "".join(
        f", l{p} AS (SELECT day, n >> {32 - p} << {32 - p} AS b, count(*) AS requests, count(*) FILTER (free) AS own FROM "
        f"(SELECT r.*, " + (" AND ".join(f"NOT EXISTS (FROM h{q} h WHERE h.day = r.day AND h.b = r.n >> {32 - q} << {32 - q})"
                                         for q in PREFIXES if q > p) or "true")
        + f" AS free FROM r WHERE n IS NOT NULL) GROUP BY ALL), h{p} AS (SELECT l.*, {_SHOWN.format(p)} AS block "
        f"FROM l{p} l JOIN days USING (day) WHERE own * 100 >= total)"
        for p in PREFIXES
    )
    + " " + " UNION ALL ".join(f"SELECT day, block, requests, own AS own_requests FROM h{p}" for p in PREFIXES)
)
_ROUNDS = [(24, "city, n >> 8", "n IS NOT NULL"), (16, "city, n >> 16", "n IS NOT NULL"), (8, "city, n >> 24", "n IS NOT NULL"), (0, "city", "true")]
ANONYMOUS_CLEAN_LOG_DUCKDB = over_clean_log(
    f", a0 AS (SELECT DISTINCT city, n, CASE WHEN n IS NULL THEN ip END AS other FROM (SELECT city, ip, {_NUMBER} AS n FROM clean))"
    + "".join(
        f", g{i} AS (SELECT *, {able} AND count(*) FILTER ({able}) OVER (PARTITION BY {by}) >= 5 AS fits FROM a{i})"
        f", d{i} AS (SELECT city, n, other, {f'n >> {32 - p} << {32 - p}' if p else 'NULL'} AS b, {p} AS p FROM g{i} WHERE fits)"
        f", a{i + 1} AS (SELECT city, n, other FROM g{i} WHERE NOT fits)"
        for i, (p, by, able) in enumerate(_ROUNDS)
    )
    + ", done AS (" + " UNION ALL ".join(f"SELECT *, city AS shown FROM d{i}" for i in range(4))
    + " UNION ALL SELECT city, n, other, NULL, 0, NULL FROM a4)"
    + f" SELECT url, courseType, courseId, traffic, CASE WHEN b IS NOT NULL THEN {_SHOWN.format('p')} END AS ip, shown AS city, \"time\", \"day\" "
    f"FROM (SELECT *, {_NUMBER} AS num FROM clean) c JOIN done d ON d.city = c.city AND d.n IS NOT DISTINCT FROM c.num "
    "AND d.other IS NOT DISTINCT FROM CASE WHEN c.num IS NULL THEN c.ip END"
)
