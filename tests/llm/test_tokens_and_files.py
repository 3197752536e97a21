import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from coursepulse.llm import packing, sharding, tokens, warc

PIECES = ["a", "th", "ing", "'", "ll", "re", "'ve", " ", "  ", "\n", "\t", "é", "字", "😀", "12", "***", "<|endoftext|>", "<|endo", "The", "keit"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.vocabulary_path())


def test_every_prefix_has_the_librarys_count(library):
    rng, counter = random.Random(2), tokens.PrefixCounter(tokens.vocabulary_path())
    for _ in range(400):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 12)))
        want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert counter.counts(text).tolist() == want, text
    word = b"unbelievablekeitheitstress"
    assert counter.prefix_counts(word) == [len(counter.encode(word[:i])) for i in range(1, len(word) + 1)]


def test_stored_steps_answer_budget_questions(docs, library):
    counted = docs.select("text", tokens.prefix_tokens("text", tokens.vocabulary_path()).alias("t")).select(
        "text", "t.n_tokens", tokens.tokens_of_prefix("t.steps", 100).alias("first"), tokens.chars_within("t.steps", 20).alias("fits"))
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in counted.collect():
        text = r.text or ""
        assert (r.n_tokens, r.first) == (size(text), size(text[:100]))
        assert size(text[: r.fits]) <= 20 and all(size(text[:n]) > 20 for n in range(r.fits + 1, min(len(text), r.fits + 40) + 1))


def test_packing_places_each_token_once(docs, odd_rows, library, no_docs):
    got = packing.pack_documents(docs, tokens.vocabulary_path()).collect()
    whole = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 0]
    placed = Counter((r.doc_id, r.start + i, t) for r in got for i, t in enumerate(np.frombuffer(r.ids, "<u4").tolist()))
    assert placed == Counter((i, at, t) for i, text in odd_rows for at, t in enumerate(whole(text)))
    sequences, steps = defaultdict(list), Counter()
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sum(p.length for p in sequences[r.sequence_id]) and r.length * 4 == len(r.ids)
        sequences[r.sequence_id].append(r)
        steps[r.step_group] += r.length
    short = [s for s in sequences.values() if sum(p.length for p in s) != s[0].window]
    assert len(short) <= docs.rdd.getNumPartitions() and max(steps.values()) <= packing.STEP_TOKENS
    assert packing.pack_documents(no_docs, tokens.vocabulary_path()).count() == 0


def test_cuts_have_the_smallest_possible_maximum():
    rng = random.Random(4)
    best = lambda sizes, k: sum(sizes) if k == 1 else min(
        (max(sum(sizes[:i]), best(sizes[i:], k - 1)) for i in range(len(sizes) + 1)), default=0)
    for _ in range(60):
        sizes, k = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        cuts = sharding.minimax_cuts(np.array(sizes), k)
        parts = [sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)]
        assert len(parts) <= k and sum(parts) == sum(sizes) and max(parts) == best(sizes, k)


def test_a_text_with_many_copies_leaves_no_shard_empty(spark):
    rows = [(i, "the same text " * 9 if i % 3 == 0 else f"{i} is another text " * 6) for i in range(3000)]
    loads = Counter()
    for r in sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect():
        loads[r.shard] += r.size
    others = sorted(loads.values())[:-1]
    assert len(others) == 39 and sum(others) > 0.8 * 39 * max(others)


def test_shards_are_gapless_and_keep_equal_texts_together(docs, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 7)
    got, slots, homes = sharding.assign_shards(docs, 5).collect(), defaultdict(list), defaultdict(set)
    size = lambda t: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode()))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, *size(t)) for i, t in odd_rows)
    for r in got:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert set(slots) <= set(range(5)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in homes.values()} == {1}
    assert sharding.assign_shards(no_docs, 5).count() == 0


def test_archives_give_back_every_page(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(warc, "CHUNK_BYTES", 70)
    long = "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n字" * 50
    pages = [(1, "a\r\nb"), (2, long), (3, long), (4, ""), (5, None), (6, "a\r\nb"), (7, "x" * 70), (7, "x" * 70), (8, "y" * 500), (None, "z")]
    frame = spark.createDataFrame([(i, f"http://h/{i}\r\nX: 1", h, "q") for i, h in pages], "page_id long, url string, html string, first string")
    warc.write_warc(frame, scratch)
    got = {r.page: r for r in warc.read_warc(spark, scratch).collect()}
    assert len(got) == 9
    first = {2: None, 3: 2, 4: None, 5: 4, 6: 1}
    for i, html in pages:
        data, r = (html or "").encode(), got[None if i is None else str(i)]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and r.payload_bytes == len(data)
        assert (r.refers_to or None) == (str(first[i]) if first.get(i) else None)
        assert r.record_type == ("revisit" if first.get(i) else "response")
        assert r.payload == (None if first.get(i) else data)


def test_a_record_without_one_of_its_segments_has_no_payload():
    head = b"HTTP/1.1 200 OK\r\n\r\n"
    assert warc.read_answer([head, b"ab"], [1, 2], len(head) + 2) == (b"ab", 2)
    assert warc.read_answer([head, b"ab"], [1, 3], len(head) + 2) == (None, None)
    assert warc.read_answer([head, b"ab"], [1, 2], None) == (None, None)
    assert warc.read_answer([head, b"ab"], [1, 2], len(head) + 9) == (None, None)
    with pytest.raises(ValueError):
        warc.decode_chunks(b"5\r\nab\r\n0\r\n\r\n")


def test_archives_of_other_crawlers_can_be_read(spark, scratch):
    # made up: header names in other letter case, no space after the colon, and a body that was cut short
    def record(name, answer):
        return f"WARC/1.0\r\nwarc-type:Response\r\nWarc-Record-ID:<{name}>\r\ncontent-length:{len(answer)}\r\n\r\n{answer}\r\n\r\n".encode()

    plain = "HTTP/1.1 200 OK\r\nContent-Length:5\r\n\r\nhello"
    chunks = "HTTP/1.1 200 OK\r\nTRANSFER-ENCODING:Chunked\r\n\r\n5\r\nhello\r\n"
    packed = b"".join(gzip.compress(record(i, a)) for i, a in enumerate([plain, chunks + "0\r\n\r\n", chunks + "9\r\nwor", ""]))
    os.makedirs(scratch)
    with open(f"{scratch}/one.warc.gz", "wb") as f:
        f.write(packed)
    got = warc.read_warc(spark, scratch).collect()
    assert sorted((r.payload or b"", r.payload_bytes) for r in got if r.payload_bytes is not None) == [(b"", 0), (b"hello", 5), (b"hello", 5)]
    assert len(got) == 4


def test_long_white_space_is_counted_and_packed(spark, library):
    gap = 2_000_000
    texts = [" " * gap + "end", "start" + " " * gap + "end", "start" + " \n" * (gap // 2), "x" + "\n" * 5000 + "y"]
    size = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = frame.select("doc_id", tokens.prefix_tokens("text", tokens.vocabulary_path()).alias("t")).select("doc_id", "t.n_tokens")
    assert dict(map(tuple, counted.collect())) == dict(enumerate(size))
    packed = packing.pack_documents(frame, tokens.vocabulary_path()).select("doc_id", "doc_tokens").distinct()
    assert dict(map(tuple, packed.collect())) == {i: n + 1 for i, n in enumerate(size)}


def test_a_few_more_texts_than_shards_use_every_shard():
    for n in (40, 41, 55, 79, 80, 81, 400):
        cuts = sharding.minimax_cuts(np.full(n, 100), 40)
        parts = np.diff([0, *cuts])
        assert len(parts) == 40 and parts.sum() == n and parts.max() == -(-n // 40) and parts.min() >= n // 40
