"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Words that a rewrite changes are replaced by typed placeholders, which turns a
question into a template. Windows of five template words are looked up in a
hash table of the benchmark's windows, and so are windows with names as plain
words, since a copy in other letter case does not show what is a name. A window that an item repeats matches
at several places, so matches are judged by where they let the item begin, and
each window of the document stands for one of the item. Where enough of an
item's windows are matched, the placeholders are compared: one value of the
item must stand for one value in the document throughout, or the match is
chance.

The benchmark is worked through in blocks of bounded size that each task holds
in memory; documents are read in place and never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coursepulse.llm.frames import bound_batches, utf8

WINDOW = 5
MIN_COVERAGE = 0.8
MIN_CONSISTENT = 0.9
BLOCK_ITEMS = 50_000
BLOCK_BYTES = 8 << 20
"""Most benchmarks fit into one block, for which the documents are read once."""
WORDS_KEPT = 300_000

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent % $ € £ °c °f".split()
)
PUNCTUATION = ".,;:!?\"'()[]"
NUMBER, NAME, UNIT = (xxh64_intdigest(x) for x in ("<number>", "<name>", "<unit>"))
SLOTS = np.array([NUMBER, NAME, UNIT], np.uint64)


class Templates:
    """Turns words into template words, remembering the ones it has seen."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, int, bool]] = {}

    def _word(self, raw: bytes) -> tuple[int, int, bool]:
        """Template word at a sentence's start and elsewhere, and whether a sentence ends here."""
        text = raw.decode("utf-8", "replace")
        core = text.strip(PUNCTUATION) or text
        plain = xxh64_intdigest(core.lower())
        inner = plain
        if any(c.isdigit() for c in core):
            plain = inner = NUMBER
        elif core.lower() in UNITS:
            plain = inner = UNIT
        elif core[0].isupper() and not core.isupper():
            inner = NAME
        if len(self.known) >= WORDS_KEPT:
            self.known.clear()
        found = self.known[raw] = plain, inner, text.rstrip("\"')]")[-1:] in (".", "!", "?", ":")
        return found

    def of(self, text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The text's words and their template words as hashes, then those with names as plain words."""
        known, word, start, out, plain = self.known, self._word, True, [], []
        words = text.split()
        for w in words:
            first, inner, ends = known.get(w) or word(w)
            out.append(first if start else inner)
            plain.append(first)
            start = ends
        return words, np.array(out, np.uint64), np.array(plain, np.uint64)


def window_hashes(template: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """One hash for each run of ``width`` template words; a shorter text is one run."""
    if not len(template):
        return template
    width = min(width, len(template))
    n = len(template) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = (out ^ template[i : n + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


class Block:
    """A hash table of the template windows of some benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        templates, self.items, self.at, self.widths = Templates(), [], defaultdict(list), {WINDOW}
        for item, text in items:
            words, template, plain = templates.of(text)
            hashes, named = window_hashes(template), window_hashes(plain)
            if not len(hashes):
                continue
            slots = np.isin(template, SLOTS)
            width = min(WINDOW, len(words))
            self.widths.add(width)
            telling = [i for i in range(len(hashes)) if not slots[i : i + width].all()]  # else any names would match
            entries = [(int(form[i]), i) for form in (hashes, named) for i in telling]
            if telling[:1] == [0]:  # in a document, the item may follow words of the same sentence
                inner = np.append(np.uint64(templates.known[words[0]][1]), template[1:width])
                entries.append((int(window_hashes(inner)[0]), 0))
            for hashed, i in set(entries):
                self.at[hashed].append((len(self.items), i))
            self.items.append((item, words, slots, len(telling)))
        self.shift = np.uint64(64 - max(16, (8 * len(self.at)).bit_length()))  # at most one place in eight is taken
        self.filter = np.zeros(1 << (64 - int(self.shift)), bool)
        self.filter[np.fromiter(self.at, np.uint64, len(self.at)) >> self.shift] = True

    def leaks(self, text: bytes, templates: Templates) -> list[tuple[int, int, int, float, int]]:
        """``item_id, start_word, n_words, coverage, changed`` for each item found in the text."""
        words, template, plain = templates.of(text)
        met = defaultdict(set)
        for width in self.widths:
            hashes, named = window_hashes(template, width), window_hashes(plain, width)
            for form, new in ((hashes, True), (named, named != hashes)):
                for j in np.flatnonzero(self.filter[form >> self.shift] & new).tolist():
                    for item, i in self.at.get(int(form[j]), ()):
                        met[item].add((j, i))
        return [best for item, pairs in met.items() if (best := self._judge(item, pairs, words))]

    def _judge(self, item: int, pairs: set[tuple[int, int]], words: list[bytes]) -> tuple | None:
        """The place in the text that matches the item best, if it matches well enough."""
        name, own, slots, telling = self.items[item]
        if len({i for _, i in pairs}) < MIN_COVERAGE * telling:
            return None
        begins = defaultdict(list)  # pairs by where the item would begin
        for j, i in sorted(pairs):
            begins[j - i].append((j, i))
        ordered, best = sorted(begins), None
        for start in sorted(ordered, key=lambda s: -len(begins[s])):
            for drift in (0, WINDOW, len(own)):  # words added or left out move the rest of the item
                near = ordered[bisect_left(ordered, start - drift) : bisect_right(ordered, start + drift)]
                if sum(len(begins[s]) for s in near) < MIN_COVERAGE * telling:
                    continue
                near.sort(key=lambda s: (s != start, -len(begins[s])))
                matched = _one_to_one(pair for s in near for pair in begins[s])
                coverage = len(matched) / telling
                if coverage < MIN_COVERAGE or best and coverage <= best[3]:
                    continue
                stands = defaultdict(set)
                for i, j in matched.items():
                    for k in range(min(WINDOW, len(own) - i)):
                        if slots[i + k]:
                            stands[_value(own[i + k])].add(_value(words[j + k]))
                changed = sum(v != {k} for k, v in stands.items())
                if len(own) < WINDOW and not any(_same_words(own, words[j : j + len(own)]) for j in matched.values()):
                    continue  # so few words say nothing once one of them is another
                if sum(len(v) == 1 for v in stands.values()) >= MIN_CONSISTENT * len(stands):
                    first, last = min(matched.values()), max(matched.values())
                    best = name, first, min(last + min(WINDOW, len(own)), len(words)) - first, coverage, changed
            if best and best[3] == 1:
                break
        return best


def _value(word: bytes) -> str:
    """What a placeholder stands for, in any letter case."""
    return word.decode("utf-8", "replace").strip(".,;:!?").lower()


def _same_words(some: list[bytes], others: list[bytes]) -> bool:
    """Whether the words are the same but for letter case and punctuation around them."""
    plain = lambda words: [w.decode("utf-8", "replace").strip(PUNCTUATION).lower() for w in words]
    return plain(some) == plain(others)


def _one_to_one(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The text's window for each of the item's, where earlier pairs go first and no window is used twice."""
    matched, used = {}, set()
    for j, i in pairs:
        if i not in matched and j not in used:
            matched[i] = j
            used.add(j)
    return matched


def blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items, at most ``size`` and BLOCK_BYTES (or one longer item) at a time on this machine."""
    rows = benchmark.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), utf8(text_col)).distinct()
    block, held = [], 0
    for item, text in rows.toLocalIterator():
        if block and (len(block) == size or held + len(text) > BLOCK_BYTES):
            yield block
            block, held = [], 0
        block.append((item, bytes(text)))
        held += len(text)
    if block:
        yield block


_built: dict[str, Block] = {}
"""The block that this worker looked up last, kept from task to task."""


def _block(name: str, items: list[tuple[int, bytes]]) -> Block:
    if name not in _built:
        _built.clear()
        _built[name] = Block(items)
    return _built[name]


def leaks_of(text: str | Column, block: list[tuple[int, bytes]]) -> Column:
    """Array of the items of ``block`` that the text holds, with place, coverage and number of changed values."""

    block_name = uuid4().hex

    @F.pandas_udf("array<struct<item_id: long, start_word: int, n_words: int, coverage: double, changed: int>>")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found, templates = _block(block_name, block), Templates()
        names = ("item_id", "start_word", "n_words", "coverage", "changed")
        for part in parts:
            yield pd.Series([[dict(zip(names, x)) for x in found.leaks(t, templates)] for t in part], dtype=object)

    return of(utf8(text))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text", block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Columns: ``id_col``, ``item_id``, ``start_word``, ``n_words``, ``coverage``
    (share of the item's windows, 0.8 or more) and ``changed`` (values that
    differ from the item's). Items of fewer than five words are found unchanged
    only. Null and empty texts hold nothing and are found
    nowhere; items with a null id are skipped; repeated rows are reported each.
    An empty benchmark gives an empty result. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    found = docs.select(F.col(id_col)).limit(0).selectExpr(
        f"`{id_col}`", "0L item_id", "0 start_word", "0 n_words", "0D coverage", "0 changed"
    )
    for block in blocks(benchmark, item_col, item_text, block_items):
        found = found.unionByName(docs.select(F.col(id_col), F.inline(leaks_of(text_col, block))))
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text: str = "text", block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; columns stay as they are."""
    bound_batches(docs.sparkSession)
    for n, block in enumerate(blocks(benchmark, item_col, item_text, block_items)):
        docs = (docs.checkpoint() if n else docs).where(F.size(leaks_of(text_col, block)) == 0)
    return docs
