"""Group documents whose SimHash fingerprints differ in a few bits only.

A fingerprint's 64 bits are cut into 16 segments of four, and each segment is
reduced to its number of ones. Flipping one bit changes one of those counts by
one, so the Manhattan distance between two count vectors never exceeds the
bit distance of their fingerprints. Two vectors within distance ``2r`` have a
grid point within ``r`` of both. Each distinct fingerprint is therefore
entered at the grid points around its own vector, fingerprints that meet at a
point are compared bit by bit, and no close pair is missed.

Counts alone let many unrelated fingerprints meet once there are billions. The
segments are therefore split into one part more than bits may differ. One part
of a close pair is the same in both, so there is a grid for each part, in which
that part's segments stand for themselves instead of being counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coursepulse.llm.frames import bound_batches, utf8
from coursepulse.operators.graph import connected_components

SEED = 42
BLOCK = 1 << 16
"""Shingles whose bits are counted at once."""


def shingles(text: bytes, width: int) -> Iterable[bytes]:
    """Runs of ``width`` words, A-Z in lower case; a shorter text is one run, a text without words has none."""
    words = text.lower().split()
    if len(words) < width:
        return [b" ".join(words)] if words else []
    return map(b" ".join, zip(*(words[i:] for i in range(width))))


def fingerprint(text: bytes, width: int) -> int:
    """Signed 64-bit SimHash: a bit is one if more than half of the shingle hashes have it."""
    ones, total, runs = np.zeros(64, np.int64), 0, iter(shingles(text, width))
    while len(block := np.fromiter(map(xxh64_intdigest, islice(runs, BLOCK), repeat(SEED)), np.uint64)):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def simhash(text: str | Column, width: int) -> Column:
    """Column of fingerprints over shingles of ``width`` words."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([fingerprint(t, width) for t in part], dtype="int64")

    return of(utf8(text))


def segment_counts(bits: str) -> Column:
    """Ones in each of the 16 four-bit segments, plus one, side by side in the same 64 bits.

    The extra one leaves room to step down from a count of zero.
    """
    ones = 1229782938247303441  # the lowest bit of each segment
    return F.expr(" + ".join(f"(shiftrightunsigned({bits}, {i}) & {ones}L)" for i in range(4)) + f" + {ones}L")


def grid_steps(max_bits: int) -> list[tuple[int, int, int]]:
    """``part, same, step`` for each grid point around a fingerprint; ``same`` masks the bits that the part keeps."""
    if max_bits > 4:
        raise ValueError("a segment's four bits have room for counts that are two apart, so at most 4 bits may differ")
    cuts, found = [16 * i // (max_bits + 1) for i in range(max_bits + 2)], []
    for part, (first, end) in enumerate(zip(cuts, cuts[1:])):
        same = (16**end - 16**first + 2**63) % 2**64 - 2**63  # as a signed number
        near, steps = [s << (4 * i) for i in range(16) if not first <= i < end for s in (0, 1, -1)], {0}
        for _ in range((max_bits + 1) // 2):
            steps = {a + b for a in steps for b in near}
        found += [(part, same, step) for step in sorted(steps)]
    return found


def meetings(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a < b``: fingerprints of column ``bits`` that share a grid point, once for each point."""
    steps = ", ".join(f"struct({part} as part, {same}L as same, {step}L as step)" for part, same, step in grid_steps(max_bits))
    at = prints.select("bits", segment_counts("bits").alias("counts"), F.expr(f"inline(array({steps}))")).selectExpr(
        "bits", "((counts & ~same) + step) ^ (bits & same) as point", "part")
    return at.toDF("a", "point", "part").join(at.toDF("b", "point", "part"), ["point", "part"]).where("a < b").select("a", "b")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a < b``: all pairs of the distinct longs in column ``bits`` that differ in 1 to ``max_bits`` (at most 4) bits."""
    return meetings(prints, max_bits).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the least id that links lead to, the row's own included.
    Equal fingerprints are merged before anything is compared, so thousands of
    copies cost one entry. Texts without words (null and empty ones too) have
    fingerprint zero and link like any other. A row with a null id gets its
    group's least id, or null when the group has no other. Further columns of
    ``docs`` are ignored; repeated rows stay repeated.
    """
    bound_batches(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), simhash(text_col, width).alias("bits")).checkpoint()
    firsts = marked.groupBy("bits").agg(F.min("id").alias("first")).checkpoint()
    linked = connected_components(close_pairs(firsts, max_bits), "a", "b")
    groups = firsts.join(linked, firsts.bits == linked.node, "left").select(
        "bits", F.coalesce("component", "bits").alias("component"), "first"
    )
    least = groups.groupBy("component").agg(F.min("first").alias("least"))
    named = groups.join(least, "component").select("bits", "least")
    return marked.join(named, "bits").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def keep_firsts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                max_bits: int = 2) -> DataFrame:
    """``docs`` with only the least id of each group of :func:`near_duplicates`; columns stay as they are.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    groups = near_duplicates(docs.select(id_col, text_col), id_col, text_col, width, max_bits)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
