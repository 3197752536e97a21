"""Align the tokens that two vocabularies cut the same text into, and count which go together.

Tokens of both sides that share a byte are linked. Where tokens of both end at
the same byte, a group ends. How often a pair of token ids is linked in the whole
corpus says how well the two stand for each other.

A space after another character begins a new token in both vocabularies, so a
text is aligned stretch by stretch between such spaces, and each worker aligns a
stretch once however often it occurs.

Counting takes a first pass over the texts. Its distinct pairs get a minimal
perfect hash, which numbers them without gaps; each task adds up a dense vector of
counts in that order, and the vectors are summed in a tree. A second pass aligns the
documents again and looks the counts up by hash, checking the pair stored at
each place. Pairs are worked through in slices of bounded size by the second
vocabulary's ids, so that a worker holds one slice at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coursepulse.llm.frames import bound_batches, utf8
from coursepulse.llm.line_dedup import build_perfect_hash, perfect_hash
from coursepulse.llm.tokens import encode_text, load_encoding

SLICE_PAIRS = 1 << 22
"""Distinct pairs of ids whose counts a worker holds at once."""
KEPT_BYTES = 48 << 20
"""Text of the stretches that a worker remembers."""
BLOCK = 1 << 17
"""Counts of a vector that are summed together."""
BRANCHES = 16
"""Vectors that the first level of the sum adds up side by side."""
GAP = re.compile(r"(?<=\S) (?!\Z)")
"""A space after a character other than white space; one at a text's end stays with its word."""
UNEVEN = r"^$|^ | $|[\x00-\x20\x7f-\x{a0}\x{1680}\x{2000}-\x{206f}\x{3000}] "
"""Texts where a space may not be a gap: one at either end or after white space. A few others match too."""
BATCH_BYTES = 4 << 20
"""Text that is aligned at once; its tokens and links take many times its size."""


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The model and the bytes of each of its pieces."""
    model = SentencePieceProcessor(model_file=path)
    spelled = [model.id_to_piece(i) for i in range(len(model))]
    if any(re.search("[^▁]▁", piece) for piece in spelled):
        raise ValueError(f"pieces of this model go on after a word's end: {path}")
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)]


class Slice(NamedTuple):
    """Counts of the distinct pairs in a slice, at the places that the perfect hash gives them."""

    number: int
    of: int
    levels: list[bytes]
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray


def in_slice(keys: np.ndarray, number: int, of: int) -> np.ndarray:
    """Whether the second id of each pair falls into the slice."""
    return (keys & 0xFFFFFFFF) % of == number


def split_stretches(texts: pd.Series) -> tuple[pa.Array, np.ndarray]:
    """The stretches of all texts one after the other, and how many each text has."""
    whole = pa.array([t.decode("utf-8", "replace") for t in texts], pa.large_string())
    parts, uneven = pc.split_pattern(whole, " "), np.flatnonzero(pc.match_substring_regex(whole, UNEVEN))
    if len(uneven):
        order = np.arange(len(whole))
        order[uneven] = len(whole) + np.arange(len(uneven))
        apart = [GAP.split(t) if t else [] for t in whole.take(pa.array(uneven)).to_pylist()]
        parts = pa.concat_arrays([parts, pa.array(apart, parts.type)]).take(pa.array(order))
    return parts.flatten(), pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)


class Stretches:
    """Alignments of the stretches of text that a worker has met, a number for each."""

    def __init__(self, byte_level: str, pieces: str, known: Slice | None = None, groups: bool = True):
        self.encoding, self.slice, self.with_groups = load_encoding(byte_level), known, groups
        self.a_sizes = np.zeros(self.encoding.n_vocab, np.int64)
        for token in self.encoding.token_byte_values():
            self.a_sizes[self.encoding.encode_single_token(token)] = len(token)
        self.model, self.b_bytes = _pieces(pieces)
        self.b_sizes = np.fromiter(map(len, self.b_bytes), np.int64, len(self.b_bytes))
        if groups:
            self.a_texts, self.b_texts = _id_texts(len(self.a_sizes), ",|"), _id_texts(len(self.b_sizes), ",;")
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.held, self.groups = 0, []
        self.sizes = np.zeros((0, 7), np.int64)  # a, b, groups, links, best links, sum of counts, bytes that differ
        self.keys, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def of(self, stretches: pa.Array) -> np.ndarray:
        """Numbers of the stretches, each read as if a space stood before it."""
        coded = stretches.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [s for s in distinct if s not in self.number]
        if new:
            self._align(new)
        return np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]

    def _align(self, new: list[str]) -> None:
        new.sort(key=lambda s: s[-1:].isspace())  # last, those whose white space would go with the space of a next one
        b, raw = self.model.encode(new, num_threads=1), [b" " + s.encode() for s in new]
        spelled = self.b_bytes.__getitem__
        right = [b"".join(map(spelled, own)) == whole for own, whole in zip(b, raw)]
        lost = [s for s, ok in zip(new, right) if not ok]  # stretches that are lost on the way have no tokens
        if lost:
            new, b, raw = (list(compress(x, right)) for x in (new, b, raw))
        n_b, ends = (np.fromiter(map(len, x), np.int64, len(new)) for x in (b, raw))
        all_a, all_b, ends = self._encode(new), np.fromiter(chain.from_iterable(b), np.int64, n_b.sum()), np.cumsum(ends)
        # between two neighbouring ends lies one overlap of a token of each side: a link
        side = np.zeros(1 + sum(map(len, raw)), np.int8)
        side[np.cumsum(self.a_sizes[all_a])] = 1
        side[np.cumsum(self.b_sizes[all_b])] |= 2
        links = np.flatnonzero(side)
        side = side[links]
        to_a, to_b, meets = np.cumsum(side & 1), np.cumsum(side >> 1), side == 3
        keys = all_a[to_a - (side & 1)] << 32 | all_b[to_b - (side >> 1)]
        counts = best = np.zeros(len(keys), np.int64)
        if self.slice:
            counts, best = look_up(self.slice, keys)
        last = np.searchsorted(links, ends)  # the last link of each stretch
        tally = lambda values: np.diff(np.cumsum(values, dtype=np.int64)[last], prepend=0)
        n_links = np.diff(last, prepend=-1)
        sizes = np.zeros((len(new) + len(lost), 7), np.int64)
        sizes[: len(new), :6] = np.stack([np.diff(to_a[last], prepend=0), n_b, tally(meets), n_links, tally(best), tally(counts)], 1)
        sizes[len(new) :, 6] = 1
        self.sizes, self.keys = np.concatenate([self.sizes, sizes]), np.concatenate([self.keys, keys])
        self.ends = np.concatenate([self.ends, (self.ends[-1] if len(self.ends) else 0) + np.cumsum(sizes[:, 3])])
        if self.with_groups:
            self.groups += self._groups(all_a, all_b, to_a[meets], to_b[meets], to_a[last], to_b[last]) + [""] * len(lost)
        new += lost
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.held += sum(map(len, new))

    def _encode(self, stretches: list[str]) -> np.ndarray:
        """Ids of A for all stretches, read as one text as far as they don't end in white space."""
        joined = next((i for i, s in enumerate(stretches) if s[-1:].isspace()), len(stretches))
        ids = encode_text(self.encoding, " " + " ".join(stretches[:joined]), special=False) if joined else []
        for s in stretches[joined:]:
            ids += encode_text(self.encoding, " " + s, special=False)
        return np.array(ids, np.int64)

    def _groups(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, stretch_a: np.ndarray,
                stretch_b: np.ndarray) -> list[str]:
        """The groups of each stretch as text, given how many tokens of each side lie before the ends of groups and stretches."""
        last_a, last_b, out = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), np.empty(len(a) + len(b), object)
        last_a[to_a - 1] = last_b[to_b - 1] = 1
        before_a, before_b = np.append(0, to_a), np.append(0, to_b)
        # in each group, the tokens of A come first
        out[np.arange(len(a)) + np.repeat(before_b[:-1], np.diff(before_a))] = self.a_texts[last_a, a]
        out[np.arange(len(b)) + np.repeat(before_a[1:], np.diff(before_b))] = self.b_texts[last_b, b]
        parts, ends = out.tolist(), (stretch_a + stretch_b).tolist()
        return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=4)
def _id_texts(n: int, signs: str) -> np.ndarray:
    """Each id below ``n`` as text, with each of the signs after it."""
    return np.array([[f"{i}{sign}" for i in range(n)] for sign in signs], object)


def look_up(known: Slice, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count of each pair, and whether no other pair with the same second id has a higher one.

    Zeros for pairs outside the slice, and for those that only texts without tokens hold: they were never counted.
    """
    counts, best = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    inside = np.flatnonzero(in_slice(keys, known.number, known.of))
    if len(inside) and len(known.keys):
        at = perfect_hash(known.levels, keys[inside].view(np.uint64))
        right = known.keys[at] == keys[inside]
        counts[inside[right]], best[inside[right]] = known.counts[at[right]], known.best[at[right]]
    return counts, best


class Read(NamedTuple):
    """Stretches of some texts: their numbers one after the other, how many each text has, and sums for each text."""

    numbers: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray


def read_texts(known: Stretches, texts: pd.Series) -> Read:
    """Align the texts. One that B can't spell has no stretches left in its sums."""
    if known.held > KEPT_BYTES:
        known.clear()
    stretches, lengths = split_stretches(texts)
    numbers = known.of(stretches)
    totals, ends = np.pad(np.cumsum(known.sizes[numbers], axis=0), ((1, 0), (0, 0))), np.cumsum(lengths)
    sizes = totals[ends] - totals[ends - lengths]
    return Read(numbers, lengths, np.where(sizes[:, 6:] > 0, [0, 0, 0, 0, 0, 0, 1], sizes))


def pair_counts(texts: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``a << 32 | b`` as ``pair`` and its links ``n``, for each task and each time that its memory was full."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen = Stretches(byte_level, pieces, groups=False), np.zeros(0, np.int64)

        def pairs() -> pd.DataFrame:
            n = np.repeat(seen, np.diff(known.ends, prepend=0))
            distinct, place = np.unique(known.keys, return_inverse=True)
            total = np.bincount(place, n, len(distinct)).astype(np.int64)
            return pd.DataFrame({"pair": distinct[total > 0], "n": total[total > 0]})

        for part in parts:
            if known.held > KEPT_BYTES:
                yield pairs()
                seen = np.zeros(0, np.int64)
            read = read_texts(known, part["text"])
            whole = np.repeat(read.sizes[:, 6] == 0, read.lengths)
            found = np.bincount(read.numbers[whole], minlength=len(known.number))
            found[: len(seen)] += seen
            seen = found
        if len(seen):
            yield pairs()

    return texts.mapInPandas(count, "pair long, n long")


def _hashed(rows: pd.DataFrame) -> pd.DataFrame:
    keys = np.sort(rows["pair"].to_numpy(np.int64))
    levels = build_perfect_hash(keys.view(np.uint64))
    placed = np.empty(len(keys), np.int64)
    placed[perfect_hash(levels, keys.view(np.uint64))] = keys
    return pd.DataFrame({"levels": [levels], "pairs": [placed.tobytes()]})


def _sum_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(v, np.int64) for v in rows["counts"]], axis=0)
    return pd.DataFrame({"branch": [0], "block": rows["block"].iloc[:1].to_list(), "counts": [total.tobytes()]})


def count_slice(partial: DataFrame, number: int, of: int) -> Slice:
    """Perfect hash and summed counts of the pairs in slice ``number``; at most about SLICE_PAIRS of them."""
    rows = partial.where(F.pmod(F.col("pair").bitwiseAND(0xFFFFFFFF), F.lit(of)) == number)
    hashed = rows.select("pair").distinct().groupBy().applyInPandas(_hashed, "levels array<binary>, pairs binary").first()
    if hashed is None:
        return Slice(number, of, [], *[np.zeros(0, np.int64)] * 3)
    levels, keys = [bytes(x) for x in hashed.levels], np.frombuffer(hashed.pairs, np.int64)
    sent = partial.sparkSession.sparkContext.broadcast((levels, keys))

    def vector(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels, keys = sent.value
        total = np.zeros(-(-len(keys) // BLOCK) * BLOCK, np.int64)
        for part in parts:
            pairs = part["pair"].to_numpy(np.int64)
            at = perfect_hash(levels, pairs.view(np.uint64))
            if not (keys[at] == pairs).all():
                raise ValueError("the perfect hash misses a pair")
            np.add.at(total, at, part["n"].to_numpy(np.int64))
        if total.any():
            blocks = total.reshape(-1, BLOCK)
            yield pd.DataFrame({"branch": TaskContext.get().partitionId() % BRANCHES, "block": range(len(blocks)),
                                "counts": [b.tobytes() for b in blocks]})

    kind, counts = "branch int, block int, counts binary", np.zeros(-(-len(keys) // BLOCK) * BLOCK, np.int64)
    sums = rows.mapInPandas(vector, kind).groupBy("branch", "block").applyInPandas(_sum_blocks, kind)
    for row in sums.groupBy("block").applyInPandas(_sum_blocks, kind).toLocalIterator():
        counts[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.counts, np.int64)
    counts, second = counts[: len(keys)], keys & 0xFFFFFFFF
    highest = np.zeros(int(second.max()) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    return Slice(number, of, levels, keys, counts, counts == highest[second])


ALIGNED = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text",
                 slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for each row of ``docs``.

    ``byte_level`` names a byte-level BPE file for the ``tokenizers`` library (side A) and ``pieces`` a
    ``sentencepiece`` model (side B), both readable on every executor. A reads the text with a space before it, as B
    does by itself; special strings are plain text. ``n_links`` counts pairs of tokens that share a byte, ``n_best``
    those whose pair of ids is the most frequent for its B id in the whole corpus, ties included, and ``count_sum``
    adds up the corpus-wide counts. ``groups`` lists the ids between common ends, as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text has no tokens, and neither has one that B can't spell, such as a text with U+2581: zeros and
    an empty ``groups``. Repeated rows are counted and returned each; further columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark, BATCH_BYTES)
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    partial = pair_counts(texts.select("text"), byte_level, pieces).checkpoint()
    slices = 1 + partial.agg(F.count_distinct("pair")).first()[0] // slice_pairs
    out = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(slices):
        last = number == slices - 1
        sent = spark.sparkContext.broadcast(count_slice(partial, number, slices))
        aligned = _with_counts(sent, byte_level, pieces, last)("text", "n_best", "count_sum")
        if last:
            out = out.select("id", aligned.alias("of")).select(F.col("id").alias(id_col), "of.*")
        else:
            out = out.select("id", "text", aligned.alias("of")).select("id", "text", "of.n_best", "of.count_sum").checkpoint()
    return out


def _with_counts(sent, byte_level: str, pieces: str, groups: bool):
    """UDF that aligns texts, adds the counts of one slice to those of earlier ones and lists the groups if asked."""

    @F.pandas_udf(", ".join(f"{c} long" for c in ALIGNED) + ", groups string")
    def of(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = Stretches(byte_level, pieces, sent.value, groups)
        for texts, best, counts in parts:
            read = read_texts(known, texts)
            sizes, ends, numbers = read.sizes[:, :6].copy(), np.cumsum(read.lengths).tolist(), read.numbers.tolist()
            whole = read.sizes[:, 6] == 0
            sizes[:, 4] += best * whole
            sizes[:, 5] += counts * whole
            out = pd.DataFrame(sizes, columns=ALIGNED)
            out["groups"] = [
                ";".join(map(known.groups.__getitem__, numbers[end - n : end])) if groups and w else ""
                for end, n, w in zip(ends, read.lengths.tolist(), whole.tolist())
            ]
            yield out

    return of


def piece_model_path(name: str = "piece_bpe_32k.model") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
