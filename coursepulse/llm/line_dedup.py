"""Remove lines that many documents share, keeping each in the first document that has it.

The distinct lines are never joined with the documents' text. Their hashes are
dealt into shards, and each shard gets a minimal perfect hash: a function that
numbers its ``n`` hashes from 0 to ``n - 1`` without storing them. The numbers
index three compact arrays: a fingerprint to check the entry, the count of
documents that hold the line, and the first of them. Documents send only the
hashes of their lines to the shards and get back those to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coursepulse.llm.frames import bound_batches, utf8
from coursepulse.operators.sizing import DIMENSION_BROADCAST_ROWS

SHARD_BYTES = 64 << 20
"""Text for each shard of the line index; lines of this much text fit into one task many times over."""
PROBES = 1 << 19
"""Line hashes that look up a shard in one task; a shard that gets more is copied to further tasks."""
SPREAD = 1.5
"""Slots for each hash that a level of the perfect hash still has to place."""


def line_hash(line: bytes, min_chars: int) -> int | None:
    """Hash of the line without white space at its ends and with A-Z in lower case; None for a short line."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxh64_intdigest(key, 42) - (1 << 63)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A slot below ``size`` for each key, independent from level to level."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(keys: np.ndarray) -> list[bytes]:
    """Bit arrays, one for each level, that number the distinct uint64 ``keys``.

    A key sits on the first level where no other remaining key has its slot.
    """
    levels = []
    while len(keys):
        size = -(-int(SPREAD * len(keys) + 8) // 8) * 8
        slots = _slots(keys, len(levels), size)
        taken = np.bincount(slots, minlength=size)
        levels.append(np.packbits(taken == 1).tobytes())
        keys = keys[taken[slots] > 1]
    return levels


def perfect_hash(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Number of each key; -1 or an arbitrary number for keys that weren't indexed."""
    found, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slots = _slots(keys[left], level, len(bits))
        here = bits[slots] == 1
        ranks = np.cumsum(bits, dtype=np.int64)
        found[left[here]] = base + ranks[slots[here]] - 1
        base, left = base + int(ranks[-1]), left[~here]
    return found


def _marks(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(17)).astype(np.uint32)


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["line"].to_numpy(np.int64).view(np.uint64)
    levels = build_perfect_hash(keys)
    at = perfect_hash(levels, keys)
    marks, counts, owners = np.empty(len(keys), np.uint32), np.empty(len(keys), np.uint32), np.empty(len(keys), np.int64)
    marks[at], counts[at], owners[at] = _marks(keys), rows["n"].clip(upper=2**32 - 1), rows["owner"]
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1], "copies": 1 + int(rows["n"].sum()) // PROBES, "levels": [levels],
        "marks": [marks.tobytes()], "counts": [counts.tobytes()], "owners": [owners.tobytes()],
    })


def _probe(lines: pd.DataFrame, index: pd.DataFrame, min_docs: int) -> pd.DataFrame:
    if lines.empty or index.empty:
        return pd.DataFrame({"id": pd.Series(dtype="int64"), "line": pd.Series(dtype="int64")})
    shard, keys = index.iloc[0], lines["line"].to_numpy(np.int64).view(np.uint64)
    at = perfect_hash(list(shard["levels"]), keys)
    marks, counts, owners = (np.frombuffer(shard[c], t) for c, t in (("marks", np.uint32), ("counts", np.uint32), ("owners", np.int64)))
    shared = (at >= 0) & (marks[at] == _marks(keys)) & (counts[at] >= min_docs)
    return lines.loc[shared & (owners[at] != lines["id"].to_numpy()), ["id", "line"]]


def _line_hashes(text: Column, min_chars: int) -> Column:
    """Distinct hashes of the text's lines that are long enough."""

    @F.pandas_udf("array<long>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([list({h for x in t.split(b"\n") if (h := line_hash(x, min_chars)) is not None}) for t in part], dtype=object)

    return of(text)


def _without(text: Column, dropped: Column, min_chars: int) -> Column:
    """``text, n_lines, n_dropped``: the text without the lines whose hashes are in ``dropped``."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def of(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, drops in parts:
            out = []
            for t, drop in zip(texts, drops):
                lines = kept = t.split(b"\n")
                if drop is not None:
                    gone = set(drop)
                    kept = [x for x in lines if line_hash(x, min_chars) not in gone]
                out.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return of(text, dropped)


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of the distinct hashes in ``lines(id, line)``, with its perfect hash and arrays."""
    counted = lines.groupBy("line").agg(F.count("*").alias("n"), F.min("id").alias("owner"))
    return counted.withColumn("shard", F.pmod("line", F.lit(shards))).groupBy("shard").applyInPandas(
        _index_shard,
        "shard long, copies long, levels array<binary>, marks binary, counts binary, owners binary",
    )


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                      min_docs: int = 2) -> DataFrame:
    """``docs`` with ``text_col`` cut down and ``n_lines`` and ``n_dropped`` added (or replaced).

    Texts are split at line feeds; a null or empty text is one empty line and
    comes back empty. Lines are compared without white space at their ends and
    with A-Z in lower case. A line of ``min_chars`` code points or more that
    ``min_docs`` documents hold stays, with its repeats, in the document with
    the least id only. Ids are integers; rows that share one count as one
    document, and rows without an id stay whole and count for nothing. A
    document that loses every line has an empty text. Lines are told apart by
    64-bit hashes. All other columns pass through.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.explode(_line_hashes(utf8(text_col), min_chars)).alias("line")
    ).distinct().checkpoint()
    shards = 1 + size // SHARD_BYTES
    index = index_lines(lines, shards).checkpoint()
    spread = index.select(F.col("shard").alias("to"), F.col("copies").alias("spread"))
    if shards <= DIMENSION_BROADCAST_ROWS:  # two numbers for every SHARD_BYTES of text
        spread = F.broadcast(spread)
    sent = lines.withColumn("to", F.pmod("line", F.lit(shards))).join(spread, "to").select(
        "id", "line", "to", F.pmod(F.xxhash64("id"), F.col("spread")).alias("part")
    )
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    dropped = sent.groupBy("to", "part").cogroup(copied.groupBy("shard", "copy")).applyInPandas(
        lambda a, b: _probe(a, b, min_docs), "id long, line long"
    ).groupBy(F.col("id").alias("__of")).agg(F.collect_list("line").alias("__dropped"))
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*rest).join(dropped, F.col(id_col).cast("long") == F.col("__of"), "left")
    cut = joined.withColumn("__cut", _without(utf8(text_col), F.col("__dropped"), min_chars))
    return cut.select(
        *[F.col("__cut.text").alias(c) if c == text_col else F.col(c) for c in rest], "__cut.n_lines", "__cut.n_dropped"
    )
