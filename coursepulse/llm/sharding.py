"""Deal documents to shards of nearly equal bytes without parting equal texts.

Texts are ordered by their hash and summed into at most ``CELLS`` cells, each
an indivisible group: equal texts have equal hashes and so share a cell. The
smallest capacity for which the ordered cells fit into the shards is found by
binary search; each try fills shard after shard greedily. The cuts of the
smallest feasible capacity, moved to even out the smaller shards, are their borders. A group that alone needs
that capacity gets a shard of its own, and the others are cut anew, so that they
spread over all other shards.

Only the cells' sizes reach the driver, at most ``CELLS`` numbers whatever the
input's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_BITS = 20
CELLS = 1 << CELL_BITS
SLOT_ROWS = 20_000
"""Documents of a shard that are numbered together in one task."""


def cuts_for(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Where to cut ordered groups, given their running total, so that no part exceeds ``capacity``.

    None if that takes more than ``shards`` parts.
    """
    cuts, full = [], 0
    while full < ends[-1]:
        if len(cuts) == shards:
            return None
        cut = int(np.searchsorted(ends, full + capacity, side="right"))
        if cut == (cuts[-1] if cuts else 0):
            return None  # a group larger than the capacity
        cuts.append(cut)
        full = int(ends[cut - 1])
    return cuts


def even_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Cuts for parts of ``capacity`` at most, each as near as can be to an even share of what is left.

    The groups from ``needed[k]`` on fit into the last ``k`` shards; no cut may come earlier.
    """
    n, sizes = len(ends), np.diff(ends, prepend=0)
    back, needed = np.cumsum(sizes[::-1]), [n]
    for _ in range(shards - 1):
        kept = back[n - needed[-1] - 1] if needed[-1] < n else 0
        needed.append(n - int(np.searchsorted(back, kept + capacity, side="right")))
    cuts, at, full = [], 0, 0
    for left in range(shards, 0, -1):
        if at == n:
            break
        most = int(np.searchsorted(ends, full + capacity, side="right"))
        even = full + (int(ends[-1]) - full) / left
        cut = int(np.searchsorted(ends, even))
        if cut < n and (cut == at or ends[cut] - even < even - ends[cut - 1]):
            cut += 1
        cut = min(max(cut, needed[left - 1], at + 1), most, max(n - left + 1, needed[left - 1], at + 1))
        cuts.append(cut)
        at, full = cut, int(ends[cut - 1])
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """End of each part when ordered groups are cut into at most ``shards`` runs whose largest is as small as can be."""
    ends = np.cumsum(sizes, dtype=np.int64)
    if not len(ends) or ends[-1] == 0:
        return [len(ends)]
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if cuts_for(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return even_cuts(ends, low, shards)


def set_apart(sizes: np.ndarray, shards: int) -> tuple[list[int], np.ndarray, list[int]]:
    """Groups that get a shard each, the others in order, and where to cut those into the shards that are left.

    A group is set apart while it is what makes the largest shard large.
    """
    alone, rest = [], np.arange(len(sizes))
    while True:
        left = sizes[rest]
        cuts = minimax_cuts(left, shards - len(alone))
        if len(rest) < 2 or np.add.reduceat(left, [0, *cuts[:-1]]).max() > left.max():
            return alone, rest, cuts
        alone.append(int(rest[left.argmax()]))
        rest = np.delete(rest, left.argmax())


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and 16 for its entry."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16. Shards are numbered from 0;
    equal texts (null ones count as empty) share a shard, so a text with very
    many copies can outweigh the others, which are then spread evenly over the
    other shards. ``slot`` numbers a shard's rows from 0
    without gaps; repeated rows get slots of their own. Further columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        byte_size(F.col(text_col)).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"),
        F.xxhash64(F.col(id_col), text).alias("mix"),
    ).checkpoint()
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size")).toPandas().sort_values("cell")
    alone, rest, cuts = set_apart(cells["size"].to_numpy(np.int64), shards)
    order = cells["cell"].to_numpy()
    borders = [int(order[rest[c]]) for c in cuts if c < len(rest)]
    shard = sum((F.when(F.col("cell") >= b, 1).otherwise(0) for b in borders), F.lit(len(alone)))
    for n, group in enumerate(alone):
        shard = F.when(F.col("cell") == int(order[group]), n).otherwise(shard)
    parts = 1 + rows.count() // SLOT_ROWS
    dealt = rows.withColumn("shard", shard.cast("int")).withColumn("part", F.pmod("mix", F.lit(parts)))
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.selectExpr("shard", "part", "sum(n) over (partition by shard order by part) - n as first")
    return dealt.selectExpr(
        "id", "size", "text_crc32", "shard", "part",
        "row_number() over (partition by shard, part order by id, mix) - 1 as place",
    ).join(before, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")
    )
