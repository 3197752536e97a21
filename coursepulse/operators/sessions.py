"""Visits (sessions) and course-to-course moves of each client address.

A single address, such as an in-house crawler, can send a large share of all
requests, so nothing here orders all rows of one address in one task. Rows
are first ordered within ``(address, hour)`` chunks; the per-chunk pieces are
then linked across chunk boundaries. Pieces number at most the chunks plus
the sessions of an address, so that second step is small whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800
CHUNK_SECONDS = 3600
_MICROS = 1_000_000


def _chunked(rows: DataFrame, chunk_seconds: int) -> DataFrame:
    t = F.unix_micros("event_time")
    return rows.withColumns({"_t": t, "_chunk": F.floor(t / F.lit(chunk_seconds * _MICROS))})


def pieces_of(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """``rows`` with ``_t`` (microseconds), ``_chunk`` and ``_piece``: the runs of an address's requests within a chunk
    that no silence of more than ``gap_seconds`` interrupts."""
    in_chunk = Window.partitionBy("ip", "_chunk").orderBy("_t")
    prev = F.lag("_t").over(in_chunk)
    flagged = _chunked(rows, chunk_seconds).withColumn(
        "_new", (prev.isNull() | (F.col("_t") - prev > gap_seconds * _MICROS)).cast("int"))
    return flagged.withColumn("_piece", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))


def link_pieces(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``pieces`` (``ip, _start, _end``) with ``_session``, the number of the address's visit that each belongs to."""
    by_start = Window.partitionBy("ip").orderBy("_start")
    prev_end = F.lag("_end").over(by_start)
    linked = pieces.withColumn("_new", (prev_end.isNull() | (F.col("_start") - prev_end > gap_seconds * _MICROS)).cast("int"))
    return linked.withColumn("_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))


def sessions(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
             chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Sessions of each ``ip``: a new one starts where the silence since the previous request
    exceeds ``gap_seconds``.

    ``rows`` needs ``ip, event_time, courseType, courseId``. Returns ``ip,
    session_start, session_end, requests, courses`` (distinct course type and
    id pairs).
    """
    pieced = pieces_of(rows, gap_seconds, chunk_seconds)
    piece_courses = pieced.groupBy("ip", "_chunk", "_piece", "courseType", "courseId").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n")
    ).checkpoint()  # the log is read once
    pieces = piece_courses.groupBy("ip", "_chunk", "_piece").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n")
    )
    linked = link_pieces(pieces, gap_seconds)

    totals = linked.groupBy("ip", "_session").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("requests")
    )
    courses = (
        piece_courses.join(linked.select("ip", "_chunk", "_piece", "_session"), ["ip", "_chunk", "_piece"])
        .groupBy("ip", "_session")
        .agg(F.count_distinct("courseType", "courseId").alias("courses"))
    )
    return totals.join(courses, ["ip", "_session"]).select(
        "ip",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("requests").cast("bigint").alias("requests"),
        "courses",
    )


def ordered_steps(rows: DataFrame, steps: list[str]) -> DataFrame:
    """``ip, session_start, reached`` for each visit: how many of the course types ``steps`` it requested in this order,
    each at a later instant than the one before.

    ``rows`` needs ``ip, event_time, courseType``. A piece of a visit holds few different instants, so it is told in one
    row how far it leads from each step; the pieces of a visit are then followed in order of time.
    """
    pieces = pieces_of(rows.select("ip", "event_time", "courseType")).groupBy("ip", "_chunk", "_piece").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"),
        *[F.collect_set(F.when(F.col("courseType") == s, F.col("_t"))).alias(f"_at{i}") for i, s in enumerate(steps)],
    )

    def first_after(i: int, since: Column) -> Column:
        return F.array_min(F.filter(f"_at{i}", lambda t: t > since))

    def leads_to(step: int) -> Column:
        """Steps reached at a piece's end by a visit that had reached ``step`` before it."""
        reached, since = F.lit(step), F.lit(-(2**63)).cast("bigint")
        for i in range(step, len(steps)):
            since = first_after(i, since)
            reached = F.when(since.isNotNull(), F.lit(i + 1)).otherwise(reached)
        return reached

    follow = F.struct("_start", F.array(*[leads_to(s) for s in range(len(steps) + 1)]).alias("to"))
    visits = link_pieces(pieces.select("ip", "_start", "_end", follow.alias("_follow"))).groupBy("ip", "_session").agg(
        F.min("_start").alias("_start"), F.array_sort(F.collect_list("_follow")).alias("_follow"))
    reached = F.aggregate("_follow", F.lit(0), lambda at, piece: F.get(piece["to"], at))
    return visits.select("ip", F.timestamp_micros("_start").alias("session_start"), reached.alias("reached"))


def transitions(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Moves from one course to a different one between consecutive requests of an ``ip`` at
    most ``gap_seconds`` apart; ``rows`` needs ``ip, event_time, file, line_no, courseId``.

    Consecutive means ordered by event time, then file and line number.
    Pairs inside a chunk come from a window; the pair that spans two chunks
    joins the first row of a chunk to the last row of the address's previous
    non-empty chunk. Returns ``from_course, to_course, transitions``.
    """
    gap = gap_seconds * _MICROS
    timed = _chunked(rows, chunk_seconds)
    order = Window.partitionBy("ip", "_chunk").orderBy("_t", "file", "line_no")
    inner = timed.withColumns({"_prev_t": F.lag("_t").over(order), "_prev_c": F.lag("courseId").over(order)})
    inside = inner.where(
        F.col("_prev_t").isNotNull()
        & (F.col("_t") - F.col("_prev_t") <= gap)
        & (F.col("_prev_c") != F.col("courseId"))
    ).select(F.col("_prev_c").alias("from_course"), F.col("courseId").alias("to_course"))

    key = F.struct("_t", "file", "line_no", "courseId")
    ends = timed.groupBy("ip", "_chunk").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    prev_last = F.lag("_last").over(Window.partitionBy("ip").orderBy("_chunk"))
    bounds = ends.withColumn("_prev_last", prev_last)
    across = bounds.where(
        F.col("_prev_last").isNotNull()
        & (F.col("_first._t") - F.col("_prev_last._t") <= gap)
        & (F.col("_prev_last.courseId") != F.col("_first.courseId"))
    ).select(F.col("_prev_last.courseId").alias("from_course"), F.col("_first.courseId").alias("to_course"))

    return inside.unionByName(across).groupBy("from_course", "to_course").agg(
        F.count(F.lit(1)).alias("transitions")
    )
