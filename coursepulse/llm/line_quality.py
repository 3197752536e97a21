"""Judge documents by labelling each of their lines as content or boilerplate.

A linear-chain conditional random field scores a document's lines together:
each line by its own features, each pair of neighbours by their labels. Viterbi
decoding finds the best labelling. A document stays if enough of its words lie
in content lines and it passes two plain rules on length and repetition.

The field is trained on labelled documents: lines of good documents count as
content, lines of bad ones as boilerplate. That is often wrong for single
lines, but not for lines that look alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.frames import bound_batches, utf8

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2000
"""Labelled documents that the model is fitted to, at most; they are read on one machine."""
STRETCH_LINES = 64
"""Training reads longer documents in stretches of so many lines, which bounds its memory."""
N_FEATURES = 9


class LineModel(NamedTuple):
    """Scores for calling a line content rather than boilerplate, and for keeping the previous line's label."""

    weights: np.ndarray
    stay: float


def line_features(line: bytes, words: list[bytes], repeated: bool) -> tuple[float, ...]:
    """What a line looks like, each value from 0 to 1."""
    n = len(words)
    letters = line.lower() != line.upper()
    return (
        1.0,
        min(1.0, sum(map(line.count, SYMBOLS)) / n),
        min(1.0, line.count(b"!") / n),
        float(letters and line == line.upper()),
        float(repeated),
        1.0 / n,
        1.0 - len(set(words)) / n,
        min(1.0, (line.count(b"http") + line.count(b"@") + line.count(b"{") + line.count(b"}")) / n),
        float(line.rstrip()[-1:] in b".!?"),
    )


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside runs of ``width`` words that the text has twice or more, the first run included."""
    if len(words) <= width:
        return 0
    one = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = one[: len(one) - width + 1].copy()
    for i in range(1, width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + one[i : len(one) - width + 1 + i]
        runs ^= runs >> np.uint64(29)
    order = np.sort(runs)
    again = order[1:] == order[:-1]
    if not again.any():
        return 0
    starts = np.flatnonzero(np.isin(runs, order[1:][again]))
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + width, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def read_lines(text: bytes) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Features and word counts of the lines that have words, and how many of those repeat an earlier line."""
    features, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            features.append(line_features(line, words, line in seen))
            sizes.append(len(words))
            seen.add(line)
    return features, sizes, len(sizes) - len(seen)


def decode(scores: list[float], stay: float) -> list[bool]:
    """Viterbi: the best labelling (True is content) when line ``i`` gains ``scores[i]`` as content and each
    line that keeps its predecessor's label gains ``stay``."""
    content, other, back = 0.0, 0.0, []
    for score in scores:
        from_content, from_other = content + stay >= other, other + stay >= content
        back.append((from_content, not from_other))
        content, other = (max(content + stay, other) + score, max(other + stay, content))
    label, labels = content >= other, []
    for from_content, other_from_content in reversed(back):
        labels.append(label)
        label = from_content if label else other_from_content
    return labels[::-1]


def fit(features: list[np.ndarray], good: np.ndarray, rounds: int = 200, rate: float = 0.5) -> LineModel:
    """Fit the field by gradient ascent on the likelihood of the documents' labels.

    ``features`` has a row for each line of a document; good and bad documents weigh the same in total.
    """
    cuts = [range(0, len(rows), STRETCH_LINES) for rows in features]
    share = np.repeat([1 / len(rows) for rows in features], [len(c) for c in cuts])
    good = np.repeat(good, [len(c) for c in cuts])
    features = [rows[i : i + STRETCH_LINES] for rows, starts in zip(features, cuts) for i in starts]
    deep = max(map(len, features), default=0)
    x = np.zeros((len(features), deep, N_FEATURES))
    on = np.zeros((len(features), deep))
    for i, rows in enumerate(features):
        x[i, : len(rows)] = rows
        on[i, : len(rows)] = 1
    weights, stay = np.zeros(N_FEATURES), 0.0
    if not 0 < good.sum() < len(good):
        return LineModel(np.eye(1, N_FEATURES)[0], stay)  # nothing to tell apart: every line is content
    lines = on.sum(axis=1) * share
    share = share * np.where(good, 0.5 / lines[good].sum(), 0.5 / lines[~good].sum())
    for _ in range(rounds):
        # messages as log odds of content against boilerplate
        score = (x @ weights) * on
        ahead, after = np.zeros_like(on), np.zeros_like(on)
        pass_on = lambda odds: np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)
        for t in range(1, deep):
            ahead[:, t] = pass_on(ahead[:, t - 1] + score[:, t - 1])
        for t in range(deep - 2, -1, -1):
            after[:, t] = pass_on(after[:, t + 1] + score[:, t + 1]) * on[:, t + 1]
        content = 1 / (1 + np.exp(-np.clip(ahead + score + after, -500, 500)))
        miss = (good[:, None] - content) * on * share[:, None]
        left, right = (ahead + score)[:, :-1], (score + after)[:, 1:]
        same = np.logaddexp(left + right + stay, stay)
        kept = np.exp(same - np.logaddexp(same, np.logaddexp(left, right)))
        weights = weights + rate * 10 * (np.einsum("dt,dtf->f", miss, x) - 1e-3 * weights)
        stay += rate * float(((1 - kept) * on[:, 1:] * share[:, None]).sum() - 0.05 * stay)
    return LineModel(weights, stay)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          limit: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit a model to at most ``limit`` documents of ``labels`` (``id_col``, ``quality``: 1 good, 0 bad).

    The sample is taken by a hash of the id, half of it from each class if there are enough.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("quality").isin(0, 1)).select(
        F.col(id_col).alias("labelled"), "quality", F.xxhash64(id_col).alias("order")
    )
    picked = [known.where(F.col("quality") == q).orderBy("order", "labelled").limit(limit // 2) for q in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most ``limit`` short rows
    rows = docs.join(chosen, F.col(id_col) == F.col("labelled")).select("quality", utf8(text_col).alias("text"))

    def features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            read = [np.array(read_lines(t)[0], np.float32).tobytes() for t in part["text"]]
            yield pd.DataFrame({"quality": part["quality"], "lines": read})

    read = rows.mapInPandas(features, "quality int, lines binary").toPandas()
    read = read[read["lines"].map(len) > 0].sort_values(["quality", "lines"])  # the same model for the same rows
    return fit([np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in read["lines"]], read["quality"].to_numpy() == 1)


def judge(text: str | Column, model: LineModel, min_share: float = MIN_CONTENT_SHARE) -> Column:
    """Struct of a text's word and line counts, its share of content words and the verdict ``kept``.

    Words are runs without white space (space, tab to carriage return). A text
    fails the plain rules (``base_failed``) with fewer than 10 words or with more
    than a fifth of them in repeated five-word runs. A null or empty text has no
    words, so it fails. Texts are read whole.
    """

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " content_share double, base_failed boolean, kept boolean"
    )
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for raw in part:
                words = raw.split()
                features, sizes, repeats = read_lines(raw)
                n, again = len(words), repeated_words(words)
                failed = n < MIN_WORDS or 100 * again > MAX_REPEATED_PERCENT * n
                content = decode((np.array(features) @ model.weights).tolist(), model.stay) if features else []
                share = sum(size for size, good in zip(sizes, content) if good) / max(n, 1)
                chars = len(raw.decode("utf-8", "replace")) - sum(map(raw.count, b" \t\n\x0b\x0c\r"))
                out.append((n, chars, sum(map(raw.count, SYMBOLS)), repeats, again, share, failed,
                            not failed and share >= min_share))
            yield pd.DataFrame(out, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "content_share", "base_failed", "kept"])

    return of(utf8(text))


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the struct column ``quality`` of :func:`judge`, by a model trained on ``labels``.

    A column ``quality`` that ``docs`` has already is replaced. Repeated rows and rows without an id are judged
    like others.
    """
    bound_batches(docs.sparkSession)
    return docs.withColumn("quality", judge(text_col, train(docs, labels, id_col, text_col)))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, their columns as they are."""
    bound_batches(docs.sparkSession)
    return docs.where(judge(text_col, train(docs, labels, id_col, text_col))["kept"])
