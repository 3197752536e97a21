"""Locate client addresses in a table of IPv4 ranges.

The range table is small and does not grow with the logs, but it is dirty:
narrower ranges overlap wider ones with another city, some rows are inverted
(``ip_start > ip_end``) and some cities are null. The lookup rule is: among the
usable ranges containing an address, the narrowest wins, then the greatest
``ip_start``, then the least city; no match or a null city is ``unknown``.

Rather than resolving overlaps once per log row, the rule is applied once to
the range table: :func:`resolve_ranges` rewrites it into disjoint maximal runs,
each with its winning city. Every address then has at most one run, so the log
side needs no de-duplication after the join and its row count never changes.

The join itself is an equi-join on the /16 block of the address (``ip >> 16``)
plus a ``between`` check. Each run is exploded over the blocks it spans; runs
are disjoint, so the exploded table has at most ``runs + 65,536`` rows whatever
the ranges look like, and runs are at most twice the input ranges. That bound is
checked before the table is broadcast, so the log is never shuffled for the
lookup; beyond the bound it falls back to a shuffled join on the block key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.logline import ip_number_from_octets, ip_octets

UNKNOWN = "unknown"
"""City of an address that is not an address, matches no range, or whose range has no city."""

BLOCK_BITS = 16
"""Addresses are bucketed by their /16 block for the range join."""

BROADCAST_ROW_LIMIT = 2_000_000
"""Largest exploded lookup table (rows) that is broadcast to every task."""


def usable_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that can match anything: both ends present and not inverted."""
    return ranges.where(F.col("ip_start") <= F.col("ip_end")).select("ip_start", "ip_end", "city")


def _blocks(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.shiftright(start, BLOCK_BITS), F.shiftright(end, BLOCK_BITS)))


def resolve_ranges(ranges: DataFrame) -> DataFrame:
    """Disjoint maximal runs ``(ip_start, ip_end, city)`` covering every address some usable
    range contains; ``city`` is the winning range's city and may be null.

    Steps, all on the (small) range table: cut the address line at every range
    boundary into elementary intervals; find the ranges covering each interval
    through the /16 block join; keep the winner by (width, -ip_start, city, nulls
    last); merge neighbouring intervals with the same winning city. Ordering the
    boundaries is a window over the whole range table: it is bounded by the size
    of that dimension, never by the logs.
    """
    r = usable_ranges(ranges)
    points = (
        r.select(F.col("ip_start").alias("p"))
        .union(r.select((F.col("ip_end") + 1).alias("p")))
        .distinct()
    )
    by_point = Window.orderBy("p")
    intervals = points.select(
        F.col("p").alias("e_start"), (F.lead("p").over(by_point) - 1).alias("e_end")
    ).where(F.col("e_end").isNotNull())

    covering = r.select(
        "ip_start", "ip_end", "city", _blocks(F.col("ip_start"), F.col("ip_end")).alias("block")
    )
    winners = (
        intervals.withColumn("block", F.shiftright("e_start", BLOCK_BITS))
        .join(covering, "block")
        .where(F.col("e_start").between(F.col("ip_start"), F.col("ip_end")))
        .groupBy("e_start", "e_end")
        .agg(
            F.min(
                F.struct(
                    (F.col("ip_end") - F.col("ip_start")).alias("width"),
                    (-F.col("ip_start")).alias("neg_start"),
                    F.col("city").isNull().alias("no_city"),
                    F.col("city").alias("city"),
                )
            ).alias("w")
        )
        .select("e_start", "e_end", F.col("w.city").alias("city"))
    )

    by_start = Window.orderBy("e_start")
    prev_end = F.lag("e_end").over(by_start)
    prev_city = F.lag("city").over(by_start)
    starts_run = prev_end.isNull() | (prev_end + 1 != F.col("e_start")) | ~prev_city.eqNullSafe(F.col("city"))
    runs = winners.withColumn("new_run", starts_run.cast("int")).withColumn(
        "run", F.sum("new_run").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy("run").agg(
        F.min("e_start").alias("ip_start"),
        F.max("e_end").alias("ip_end"),
        F.first("city").alias("city"),
    ).drop("run")


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Disjoint maximal ranges with a city, giving every address the city the lookup gives it."""
    return resolve_ranges(ranges).where(F.col("city").isNotNull()).select("ip_start", "ip_end", "city")


class CityLocator:
    """Adds a ``city`` column to any frame with an address column, without shuffling it.

    Build one per job from the range table; :meth:`locate` can be applied to as
    many frames as needed.
    """

    def __init__(self, ranges: DataFrame, broadcast_row_limit: int = BROADCAST_ROW_LIMIT):
        runs = resolve_ranges(ranges)
        self.lookup = runs.select(
            F.col("ip_start").alias("_run_start"),
            F.col("ip_end").alias("_run_end"),
            F.col("city").alias("_run_city"),
            _blocks(F.col("ip_start"), F.col("ip_end")).alias("_block"),
        )
        # Runs are at most twice the input ranges and disjoint, so the exploded
        # lookup has at most 2 * ranges + 2^16 rows. Counting the input is cheap.
        self.row_bound = 2 * ranges.count() + (1 << (32 - BLOCK_BITS))
        self.broadcast = self.row_bound <= broadcast_row_limit

    def _side(self) -> DataFrame:
        return F.broadcast(self.lookup) if self.broadcast else self.lookup

    def matches(self, df: DataFrame, ip: str = "ip") -> DataFrame:
        """``df`` with ``_ip_number`` and the matching run's ``_run_*`` columns (null when none)."""
        keyed = (
            df.withColumn("_ip_octets", ip_octets(F.col(ip)))
            .withColumn("_ip_number", ip_number_from_octets(F.col("_ip_octets")))
            .withColumn("_ip_block", F.shiftright("_ip_number", BLOCK_BITS))
            .drop("_ip_octets")
        )
        side = self._side()
        cond = (keyed["_ip_block"] == side["_block"]) & keyed["_ip_number"].between(
            side["_run_start"], side["_run_end"]
        )
        return keyed.join(side, cond, "left").drop("_ip_block", "_block")

    def locate(self, df: DataFrame, ip: str = "ip", city: str = "city") -> DataFrame:
        """``df`` plus ``city``: the winning range's city, or ``unknown``."""
        located = self.matches(df, ip)
        return located.withColumn(city, F.coalesce(F.col("_run_city"), F.lit(UNKNOWN))).drop(
            "_ip_number", "_run_start", "_run_end", "_run_city"
        )

    def explain_unknown(self, df: DataFrame, ip: str = "ip") -> DataFrame:
        """``df`` plus ``city`` and ``cause``: why an address is ``unknown``
        (``not_address``, ``no_range`` or ``null_city``), null when it is located."""
        located = self.matches(df, ip)
        cause = (
            F.when(F.col("_ip_number").isNull(), F.lit("not_address"))
            .when(F.col("_run_start").isNull(), F.lit("no_range"))
            .when(F.col("_run_city").isNull(), F.lit("null_city"))
        )
        return located.withColumns(
            {"city": F.coalesce(F.col("_run_city"), F.lit(UNKNOWN)), "cause": cause}
        ).drop("_ip_number", "_run_start", "_run_end", "_run_city")
