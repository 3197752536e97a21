"""Draw documents so that the sample resembles a target corpus.

Documents are described by their words and pairs of words, counted in a fixed
number of hash buckets. Buckets that the target fills more than the corpus does
raise a document's weight, others lower it. Random noise of the Gumbel
distribution is added to the weights; the documents with the highest sums are
then a sample without replacement in proportion to the weights.

Each batch of texts interns its n-grams: a table with open addressing gives
every distinct n-gram a slot, found by its 64-bit hash and confirmed by its bytes.
The slot holds the n-gram's bucket and count, so a bucket is computed once for
each distinct n-gram, and the slot numbers of all occurrences fetch the gains of
whole documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coursepulse.llm.frames import bound_batches, numbered, utf8

BUCKETS = 10_000
MIN_WORDS = 20
SHARE = 25
"""Percent of the documents with enough words that are drawn."""
SEED = 7
BATCH_BYTES = 4 << 20
"""Text of a batch, whose n-grams take some thirty times its size."""

WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
"""A-Z in lower case; digits, letters and all bytes beyond ASCII as they are; spaces for the rest."""


class Interned:
    """The distinct n-grams of a batch, one slot each, and the slot of every occurrence."""

    def __init__(self, grams: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(grams)).bit_length())
        keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        owner = np.full(size, -1, np.int64)  # an occurrence of the n-gram in each slot
        left = np.arange(len(grams))
        while len(left):
            at = self.slots[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            first = owner[at]
            same = keys[first] == keys[left]
            same[same] = np.fromiter(
                map(eq, map(grams.__getitem__, left[same].tolist()), map(grams.__getitem__, first[same].tolist())),
                bool, int(same.sum()))
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [crc32(grams[i]) % buckets for i in owner[used].tolist()]
        self.count = np.bincount(self.slots, minlength=size)


def grams_of(text: bytes) -> tuple[list[bytes], int]:
    """The text's words and pairs of neighbouring words, and how many words there are."""
    words = text.translate(WORD_BYTES).split()
    return words + list(map(b" ".join, zip(words, words[1:]))), len(words)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket: ``buckets`` numbers, whatever the input."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for part in parts:
            grams = [g for t in part["text"] for g in grams_of(t)[0]]
            if grams:
                found = Interned(grams, buckets)
                np.add.at(total, found.bucket, found.count)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    counts = texts.select(utf8(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
    found, out = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas(), np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much more of the target than of the corpus lies in each bucket."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratio = (target + 1.0) * all_corpus / ((corpus + 1.0) * all_target)
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id, n_words, n_features, weight`` for each row; the weight is the mean gain, rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            read = [grams_of(t) for t in part]
            sizes = np.array([len(g) for g, _ in read], np.int64)
            sums, grams = np.zeros(len(read), np.int64), [g for own, _ in read for g in own]
            if grams:
                found = Interned(grams, len(gains))
                ends = np.cumsum(sizes)
                totals = np.concatenate([[0], np.cumsum(gains[found.bucket][found.slots])])
                sums = totals[ends] - totals[ends - sizes]
            yield pd.DataFrame({"n_words": [n for _, n in read], "n_features": sizes, "weight": sums // np.maximum(sizes, 1)})

    return docs.select(F.col(id_col).alias("id"), of(utf8(text_col)).alias("of")).select("id", "of.*")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text: str = "text",
             share: int = SHARE, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``id_col, n_features, weight, score, rank`` for every row of ``docs``.

    ``share`` percent of the rows with ``min_words`` words or more are drawn, rounded down: those with the highest
    scores, ties to smaller ids. ``rank`` numbers them from 1 and is null for the others. Words are runs of digits,
    letters and characters beyond ASCII, with A-Z in lower case. ``seed`` and the id decide a row's noise, so a row is
    drawn alike wherever it is stored.

    Null and empty texts have no features and weight 0; they are never drawn. Rows that share an id have the same
    noise. A row without an id has a null score and is not drawn. An empty target or corpus gives gains all the same.
    Further columns are ignored.
    """
    bound_batches(docs.sparkSession, BATCH_BYTES)
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))
    scored = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise)
    scored = scored.withColumn("able", F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))).checkpoint()
    drawn = scored.where("able").count() * share // 100
    placed = numbered(scored, F.col("able").desc(), F.col("score").desc(), F.col("id"))
    return placed.select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"),
    )
