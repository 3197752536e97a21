"""Store token ids in few bytes, in files that are read back without a loop over ids.

Ids are numbered by how often they occur, so that the frequent ones are small
numbers. Each number takes one to four bytes, as few as it needs. How many they
are stands apart in control bytes, each of which describes four numbers: a table
of 256 rows turns control bytes into lengths, and the lengths say where each
number's bytes lie.

Files hold documents in the order of their ids. A row is a block of whole
documents, so a reader can start at any block; the number of ids before each file
is kept beside them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_letters
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursepulse.llm.frames import bound_batches, utf8
from coursepulse.sources.workspace import fresh_folder

KEPT_BYTES = 128 << 20
"""Memory for the words that a worker remembers."""
BATCH_BYTES = 4 << 20
"""Text that is split into words at once."""
PUNCTUATION = ".,;:!?)*#$%&"
"""What may follow a word without changing its ids; an apostrophe or a bracket may begin something longer."""
BLOCK_IDS = 1 << 18
"""Ids in a block, unless one document has more."""

LENGTHS = np.array([[1 + (control >> shift & 3) for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)
"""Bytes of the four numbers that each control byte describes."""


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.pad(more, (0, -len(more) % 4)).reshape(-1, 4)
    controls = fours @ np.array([1, 4, 16, 64], np.uint8)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return controls.astype(np.uint8).tobytes(), data[np.arange(4) <= more[:, None]].tobytes()


def unpack_numbers(controls: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack_numbers` made these bytes of."""
    lengths = LENGTHS[np.frombuffer(controls, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


class WordIds:
    """Ids of texts, put together from those of their words, each of which is encoded when it is first met.

    For vocabularies that drop white space and ignore letter case, the ids of a text are those of its words one after the
    other, and a Latin word has those of the word in lower case and of the punctuation after it. English words are
    remembered in lower case only.
    """

    def __init__(self, path: str, kind: str = "<u4"):
        tokenizer = Tokenizer.from_file(path)
        self.encode, self.model, self.number = tokenizer.encode, tokenizer.model, {"<u2": "H", "<u4": "I"}[kind]
        one, end = (self.encode(t, add_special_tokens=False).ids for t in (" The\tEnd, ", ","))
        if one != [t.id for word in ("the", "end") for t in self.model.tokenize(word)] + end:
            raise ValueError(f"not a vocabulary that drops white space and ignores letter case: {path}")
        letters = [chr(c) for c in range(0x250) if chr(c).isalpha()]
        spelled = [tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(c)) for c in letters]
        self.spelling = str.maketrans({c: "".join(part for part, _ in parts) for c, parts in zip(letters, spelled)})
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def of(self, texts: Iterable[bytes]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned numbers of the given kind."""
        if self.held > KEPT_BYTES:
            self.known.clear()
            self.held = 0
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        words = split.values.dictionary_encode()
        letters = pc.ascii_lower(pc.ascii_rtrim(words.dictionary, PUNCTUATION))
        plain = pc.ascii_is_alpha(letters)  # A-Z and a-z only
        ends = pc.if_else(plain, pc.ascii_ltrim(words.dictionary, ascii_letters), "")
        parts = self._each(pc.if_else(plain, letters, words.dictionary)), self._each(ends), pa.scalar(b"", pa.large_binary())
        ids = pc.binary_join_element_wise(*parts).take(words.indices)
        cuts = np.append(0, np.cumsum(pc.binary_length(ids)))[split.offsets].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _each(self, words: pa.Array) -> pa.Array:
        coded = words.dictionary_encode()
        return pa.array(map(self._word, coded.dictionary.view(pa.binary()).to_pylist()), pa.large_binary()).take(coded.indices)

    def _word(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self._learn(word.decode("utf-8", "replace"))
            self.held += len(word) + len(ids) + 200  # what two small objects and their entry take besides
        return ids

    def _learn(self, word: str) -> bytes:
        core = word.rstrip(PUNCTUATION)
        letters = core.lower()
        if not letters.isalpha() or max(letters) >= "\u0250":
            ids = self.encode(word, add_special_tokens=False).ids
        elif letters == word:
            ids = [t.id for t in self.model.tokenize(word.translate(self.spelling))]
        else:
            return self._word(letters.encode()) + self._word(word[len(core):].encode())
        return pack(f"<{len(ids)}{self.number}", *ids)


@lru_cache(maxsize=1)
def _word_ids(path: str, kind: str) -> WordIds:
    """One for each worker, which keeps its words from task to task."""
    return WordIds(path, kind)


def encode_texts(docs: DataFrame, vocabulary: str, end_id: int, id_col: str, text_col: str, kind: str = "<u4") -> DataFrame:
    """``id, ids`` for each row: the ids of its text and the end id, as numbers of the given ``kind``."""

    @F.pandas_udf("binary")
    def ids_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, end = _word_ids(vocabulary, kind), np.array([end_id], kind).tobytes()
        for part in texts:
            yield pd.Series([ids + end for ids in known.of(part)], dtype=object)

    return docs.select(F.col(id_col).alias("id"), ids_of(utf8(text_col)).alias("ids"))


def _counts(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
        found[: len(total)] += total
        total = found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["token", "n"])


def ranked_ids(encoded: DataFrame, kind: str) -> np.ndarray:
    """All ids that occur, the most frequent first: at most one number for each entry of the vocabulary."""
    counts = encoded.select("ids").mapInArrow(lambda batches: _counts(batches, kind), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return counts.toPandas().sort_values(["n", "token"], ascending=[False, True])["token"].to_numpy(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], rank: np.ndarray, stored: str, block_ids: int) -> Iterator[pa.RecordBatch]:
    file, before, docs, held, kind = TaskContext.get().partitionId(), 0, [], 0, None

    def block() -> pa.RecordBatch:
        numbers = rank[np.frombuffer(b"".join(raw for *_, raw in docs), stored)]
        columns = [[file], [before], [[doc for doc, *_ in docs]], [[n for _, n, _ in docs]], *([part] for part in pack_numbers(numbers))]
        types = [pa.int64(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        names = ["file", "before", "docs", "sizes", "controls", "data"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        kind = batch.schema.field("id").type
        for doc, raw in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
            n = len(raw) // np.dtype(stored).itemsize
            if docs and held + n > block_ids:
                yield block()
                before, docs, held = before + held, [], 0
            docs.append((doc, n, raw))
            held += n
    if docs:
        yield block()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode all texts and write their ids to the new folder ``path``, in the order of ``id_col``.

    ``vocabulary`` names a ``tokenizers`` file that drops white space and ignores letter case, readable here and on every
    executor; ``end_id`` follows each document. Its special strings count as one token where they stand in a text. A null or empty text is its end
    id alone. Rows without an id come first; rows that share an id are all stored, in no fixed order. Texts are taken
    whole, and further columns are ignored. An empty table gives files without blocks.

    The folder gets three tables: ``blocks`` with the ids, ``order`` with the vocabulary's ids by frequency, and
    ``files`` with the number of ids before each file.
    """
    spark = docs.sparkSession
    bound_batches(spark, BATCH_BYTES)
    small = Tokenizer.from_file(vocabulary).get_vocab_size() <= 1 << 16 and end_id < 1 << 16
    stage, stored = fresh_folder(spark, "token-ids"), "<u2" if small else "<u4"
    encode_texts(docs, vocabulary, end_id, id_col, text_col, stored).write.parquet(stage)
    encoded = spark.read.parquet(stage)
    order = ranked_ids(encoded, stored)
    rank = np.zeros(int(order.max()) + 1 if len(order) else 0, np.uint32)
    rank[order] = np.arange(len(order))
    kind = encoded.schema["id"].dataType.simpleString()
    encoded.sort("id").mapInArrow(
        lambda batches: _blocks(batches, rank, stored, block_ids),
        f"file long, before long, docs array<{kind}>, sizes array<long>, controls binary, data binary",
    ).write.parquet(f"{path}/blocks")
    spark.createDataFrame(pd.DataFrame({"place": range(len(order)), "token": order}), "place long, token long").coalesce(
        1).write.parquet(f"{path}/order")
    totals = spark.read.parquet(f"{path}/blocks").select("file", F.expr("aggregate(sizes, 0L, (a, b) -> a + b)").alias("n"))
    totals.groupBy("file").agg(F.sum("n").alias("n")).selectExpr(
        "file", "sum(n) over (order by file) - n as first").write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids`` for each document in the files of :func:`write_token_files`.

    ``start`` is the number of ids before the document, over all files. ``ids`` are little-endian unsigned 32-bit
    numbers, the end id included.
    """
    bound_batches(spark)
    order = spark.read.parquet(f"{path}/order").toPandas().sort_values("place")["token"].to_numpy("<u4")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, sizes, controls, data in zip(*batch.columns):
                ends = np.cumsum(sizes.values)
                ids = order[unpack_numbers(controls.as_py(), data.as_py(), int(ends[-1]))].tobytes()
                starts = ends - sizes.values.to_numpy()
                found = pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(start.as_py() + starts), sizes.values, found], ["id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    files = F.broadcast(spark.read.parquet(f"{path}/files"))  # one row for each file
    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    return blocks.join(files, "file").select(F.col("first") + F.col("before"), "docs", "sizes", "controls", "data").mapInArrow(
        read, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)
