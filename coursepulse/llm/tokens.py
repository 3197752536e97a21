"""Tokenize with a byte-level BPE vocabulary file, and count the tokens of every prefix of a text.

Cutting a text changes its last tokens, so the tokens of a cut text can't be
read off the tokens of the whole one. They follow from shorter prefixes,
though: the encoding of a prefix is the encoding of a shorter prefix plus one
last token, and exactly one token fits. One pass over a word therefore gives
the count at each of its characters. The counts are stored as one byte a
character, the change against the character before. They answer how many tokens
the first ``n`` characters take and how much text a token budget holds without
encoding anything again.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.llm.frames import utf8

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE cuts a text into words before merging."""

WORDS_KEPT = 200_000
"""Distinct words whose counts a worker remembers."""


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies spell printable bytes as themselves and the others from code point 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, its added tokens included.

    The merges must be listed in the order of their ids, as they are in any
    vocabulary whose ids were given out while merging; another file is refused.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, symbols = spec["model"], _byte_of_symbol()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"not a byte-level BPE with merges in the order of their ids: {path}")
    ranks = {bytes(symbols[c] for c in word): i for word, i in model["vocab"].items() if word not in added}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


LONG_GAP = regex.compile(r"(?<!\s)\s{4096,}+")
"""Runs of white space that the pattern above must not see whole: its look-ahead takes a stack as deep as the run."""


def encode_text(encoding: tiktoken.Encoding, text: str, special: bool = True) -> list[int]:
    """Ids of the whole text, whatever its length and its runs of white space.

    With ``special``, the vocabulary's special strings are one token each, else they are plain text.
    """
    encode = partial(encoding.encode, allowed_special="all") if special else encoding.encode_ordinary
    if len(text) < 4096:
        return encode(text)
    ids, done = [], 0
    for gap in LONG_GAP.finditer(text):
        start, end = gap.span()
        end -= end < len(text)  # the last one goes with the word that follows
        ids += encode(text[done:start])
        ids += encoding._encode_single_piece(text[start:end])
        done = end
    return ids + encode(text[done:])


class PrefixCounter:
    """Token counts at every prefix of a text, for one vocabulary."""

    def __init__(self, path: str):
        self.encoding = load_encoding(path)
        self.longest = max(map(len, self.encoding.token_byte_values()))
        self.tokens = set(self.encoding.token_byte_values())
        self.words = regex.compile(PATTERN)
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.encoding.special_tokens_set))) or r"(?!)")
        self.gaps = regex.compile(r"(?<!\s)\s{2,}+(?=\S)")
        self.known: dict[str, bytes] = {}
        self.encode, self.spelled = self.encoding._encode_single_piece, self.encoding.decode_single_token_bytes
        self.fits = lru_cache(maxsize=WORDS_KEPT)(self._fits)
        self.inside = lru_cache(maxsize=WORDS_KEPT)(self._inside)

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether ``before`` and ``token`` stay two tokens when they are encoded together."""
        ids = self.encode(before + token)
        return len(ids) == 1 + bool(before) and self.spelled(ids[-1]) == token

    def word(self, word: str) -> bytes:
        """Counts (32-bit) at each character of a word that the pattern cuts out."""
        if word in ("'re", "'ve", "'ll"):  # without its last letter, such an ending falls into two words
            return array("i", [1, 2, len(self.encode(word))]).tobytes()
        raw, counts, second, first = word.encode(), [], None, None
        for done, token in enumerate(self.encode(raw)):
            inside = self.inside(first, token) or self.inside(second, first, token)
            if inside is None:
                counts = self.prefix_counts(raw)
                break
            counts += [done + n for n in inside]
            second, first = first, token
        if len(raw) != len(word):  # keep the counts where characters end
            counts = [n for n, follows in zip(counts, raw[1:] + b"a") if follows & 0xC0 != 0x80]
        return array("i", counts).tobytes()

    def _inside(self, *ids: int | None) -> list[int] | None:
        """Tokens that each prefix of the last token adds to the tokens before it, of which the others are the last.

        A prefix can merge with the token before. If the first of ``ids`` stays
        as it is then, so do all tokens before it; None if it doesn't.
        """
        *before, token = (self.spelled(i) if i is not None else b"" for i in ids)
        start, whole, added = b"".join(before), len([b for b in before if b]), []
        for end in range(1, len(token)):
            tokens = self.encode(start + token[:end])
            if before[0] and tokens[0] != ids[0]:
                return None
            added.append(len(tokens) - whole)
        return [*added, 1]

    def prefix_counts(self, raw: bytes) -> list[int]:
        """Counts at each byte of a word: a shorter prefix and the one last token that fits it."""
        last, counts = [b""], [0]
        for end in range(1, len(raw) + 1):
            for start in range(max(0, end - self.longest), end):
                token = raw[start:end]
                if token in self.tokens and self.fits(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError(f"the vocabulary can't spell {raw[:end]!r}")
        return counts[1:]

    def _plain(self, text: str) -> np.ndarray:
        """Counts at each character of a text without special tokens."""
        known, word = self.known, self.word
        words = self.words.findall(text)
        parts = []
        for w in words:
            part = known.get(w)
            if part is None:
                part = word(w)
                if len(w) < 200:
                    if len(known) >= WORDS_KEPT:
                        known.clear()
                    known[w] = part
            parts.append(part)
        inside = np.frombuffer(b"".join(parts), np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        totals = inside[np.cumsum(lengths) - 1]
        counts = inside + np.repeat(np.cumsum(totals) - totals, lengths)
        for gap in self.gaps.finditer(text):  # white space at the end of a prefix is one word
            start, end = gap.span()
            run = np.frombuffer(word(text[start:end]), np.int32)[-1]
            counts[end - 1] = (counts[start - 1] if start else 0) + run
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:1]``, ``text[:2]`` and so on, up to the whole text."""
        done, at, found = 0, 0, []
        for special in self.special.finditer(text):
            part = self._plain(text[at:special.end()])
            before = part[special.start() - at - 1] if special.start() > at else 0
            part[-1] = before + 1  # only the whole string is the special token
            found.append(done + part)
            done, at = done + int(part[-1]), special.end()
        if at < len(text):
            found.append(done + self._plain(text[at:]))
        return np.concatenate(found) if found else np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_tokens(text: str | Column, path: str) -> Column:
    """Struct ``n_tokens, steps`` for each text: its tokens, and the change of the count at each character.

    ``path`` names a byte-level BPE file for the ``tokenizers`` library and must
    be readable on every executor. Counts are those of that library without
    begin, end or padding tokens; the vocabulary's special strings count as one
    token where they stand in a text. A null text counts as empty: no tokens
    and no steps. Texts are taken whole, whatever their length.
    """

    @F.pandas_udf("n_tokens long, steps binary")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(path)
        for part in texts:
            out = []
            for raw in part:
                counts = counter.counts(raw.decode("utf-8", "replace"))
                steps = np.diff(counts, prepend=0).astype(np.int8)
                out.append((int(counts[-1]) if len(counts) else 0, steps.tobytes()))
            yield pd.DataFrame(out, columns=["n_tokens", "steps"])

    return of(utf8(text))


def tokens_of_prefix(steps: str | Column, n_chars: int) -> Column:
    """Tokens of the first ``n_chars`` characters, from the stored steps."""

    @F.pandas_udf("long")
    def of(parts: pd.Series) -> pd.Series:
        return parts.map(lambda s: int(np.frombuffer(s, np.int8)[:n_chars].sum(dtype=np.int64)))

    return of(steps)


def chars_within(steps: str | Column, max_tokens: int) -> Column:
    """Length of the longest prefix that takes at most ``max_tokens`` tokens, from the stored steps."""

    @F.pandas_udf("long")
    def of(parts: pd.Series) -> pd.Series:
        def fit(s: bytes) -> int:
            inside = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= max_tokens)
            return int(inside[-1]) + 1 if len(inside) else 0

        return parts.map(fit)

    return of(steps)
