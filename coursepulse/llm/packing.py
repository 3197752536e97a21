"""Pack tokenized documents into training sequences of several lengths with almost no padding.

Documents longer than the longest window fill whole windows first. What is left
of each document is routed to the tier of the shortest window that holds it.
Each tier is packed from its longest pieces down, and the gaps of longer
windows are filled with the longest fitting pieces of shorter tiers; the last
piece of a window is cut to the token if none fits. Sequences of one tier are
then dealt to step groups that all hold the same number of tokens.

Every task packs its own documents as a stream, so no text is shuffled, memory
does not depend on the input, and each task pads one sequence at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.frames import bound_batches, utf8
from coursepulse.llm.tokens import encode_text, load_encoding

TIERS = (1024, 512, 256)
POOL_TOKENS = 1 << 20
"""Tokens that a task gathers before it packs them."""
STEP_TOKENS = 1 << 16
"""Tokens of a step group."""


class Piece(NamedTuple):
    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class Pool:
    """Pieces by length; finding the longest that fits takes the same time however many there are."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = {}
        self.lengths = 0  # bit n: there are pieces of n tokens
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        n = len(piece.ids)
        self.by_length.setdefault(n, []).append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def _take(self, n: int) -> Piece:
        pieces = self.by_length[n]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def longest(self, at_most: int) -> Piece | None:
        n = (self.lengths & ((2 << at_most) - 1)).bit_length() - 1
        return self._take(n) if n > 0 else None

    def cut(self, n: int) -> Piece | None:
        """The first ``n`` tokens of the shortest piece that has more; the rest goes back to its tier."""
        above = self.lengths >> n
        if not above:
            return None
        piece = self._take(n + (above & -above).bit_length() - 1)
        if len(piece.ids) > n:
            self.add(Piece(piece.doc, piece.start + n, piece.ids[n:], piece.doc_tokens))
        return Piece(piece.doc, piece.start, piece.ids[:n], piece.doc_tokens)


def pack_pool(pool: Pool, tiers: tuple[int, ...], last: bool) -> Iterator[tuple[int, list[Piece]]]:
    """``(window, pieces)`` for each full sequence; with ``last`` also one that may be short."""
    for tier, shorter in zip(tiers, (*tiers[1:], 0)):
        while pool.lengths >> (shorter + 1):
            window, gap = [], tier
            while gap and (piece := pool.longest(gap) or pool.cut(gap)):
                window.append(piece)
                gap -= len(piece.ids)
            if gap and not last:
                for piece in window:
                    pool.add(piece)
                return
            yield tier if not gap else tiers[0], window


def _packed(batches: Iterator[pa.RecordBatch], path: str, end: int, tiers: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    encoding, pool, rows, made = load_encoding(path), Pool(), [], dict.fromkeys(tiers, 0)
    task = TaskContext.get().partitionId() << 40
    kind = None

    def place(window: int, pieces: list[Piece]) -> None:
        sequence, group, at = task + sum(made.values()), made[window] * window // STEP_TOKENS, 0
        made[window] += 1
        for p in pieces:
            rows.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, at, window,
                         task + group * len(tiers) + tiers.index(window)))
            at += len(p.ids)

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 9
        rows.clear()
        types = [kind, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 5]
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        kind = batch.schema.field(0).type
        for doc, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = raw.as_py().decode("utf-8", "replace")
            ids = np.array([*encode_text(encoding, text), end], "<u4")
            whole = len(ids) - len(ids) % tiers[0]
            for start in range(0, whole, tiers[0]):
                place(tiers[0], [Piece(doc, start, ids[start:start + tiers[0]], len(ids))])
            if whole < len(ids):
                pool.add(Piece(doc, whole, ids[whole:].copy(), len(ids)))
            if pool.tokens >= POOL_TOKENS:
                for window in pack_pool(pool, tiers, last=False):
                    place(*window)
            if len(rows) >= 4096:
                yield flush()
    for window in pack_pool(pool, tiers, last=True):
        place(*window)
    if rows:
        yield flush()


def pack_documents(docs: DataFrame, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row for each piece of a document: where it comes from, its token ids and where it goes.

    ``path`` names a byte-level BPE file for the ``tokenizers`` library, readable
    on every executor; ``end_id`` follows each document. ``tiers`` are the window
    lengths, longest first, each a power of two. Columns: ``id_col``, ``start``
    (tokens of the document before the piece), ``length``, ``ids`` (little-endian
    32-bit), ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` there,
    ``window`` (tokens of the sequence with padding) and ``step_group``.

    Each token of each row lies in exactly one piece. A null or empty text is
    its end id alone; rows with repeated or null ids are packed like others.
    Further columns of ``docs`` are ignored.
    """
    if any(t & (t - 1) for t in tiers) or list(tiers) != sorted(set(tiers), reverse=True):
        raise ValueError("tiers must be different powers of two, longest first")
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _packed(batches, path, end_id, tiers),
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long,"
        " `window` long, step_group long",
    ).withColumnRenamed("id", id_col)
