"""Token files, token alignment and target-like samples against versions that read each text as a whole."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coursepulse.llm import alignment, resampling, token_files, tokens

# made up: control strings, unusual white space and letters, and a long run of spaces
ODD_TEXTS = [
    "don't DON'T it's, <|endoftext|>, x<|startoftext|>y <|ENDOFTEXT|> a1b2 3.14",
    "İstanbul é ª ½ café…, '' 's! l'eau.", " a  b\n  c\t  d ", "x▁y and more", "\n\n", "<0x0A> <s> </s>;\r\n x",
    "word" + " " * 5000 + "end", "漢字かな交じり文" * 40, "B́ ́B",
]


@pytest.fixture(scope="module")
def texts(odd_rows):
    return odd_rows + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]


@pytest.fixture(scope="module")
def frame(spark, texts):
    return spark.createDataFrame([(*r, "a", "b") for r in texts], "doc_id long, text string, start string, id string").repartition(3)


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_numbers_survive_packing():
    edges = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for numbers in (edges, edges[:4], edges[:1], edges[:0], np.repeat(edges, 7)):
        controls, data = token_files.pack_numbers(numbers)
        assert len(controls) == -(-len(numbers) // 4)
        assert token_files.unpack_numbers(controls, data, len(numbers)).tolist() == numbers.tolist()
    assert len(token_files.pack_numbers(edges[:2])[1]) == 2


def test_token_files_hold_the_librarys_ids_in_order(spark, frame, texts, scratch, no_docs):
    path = tokens.vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(frame, scratch, path, block_ids=500)
    got = token_files.read_token_files(spark, scratch).collect()
    assert sum(r.n_tokens for r in got) == max(r.start + r.n_tokens for r in got)
    at = 0
    for r in sorted(got, key=lambda r: r.start):  # ids without a gap, documents in order
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
    placed = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert placed == sorted(placed, key=lambda i: (i is not None, i or 0))
    whole = lambda t: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    assert ordered((r.doc_id, bytes(r.ids)) for r in got) == ordered((i, whole(t)) for i, t in texts)
    token_files.write_token_files(no_docs, scratch + "-none", path)
    assert token_files.read_token_files(spark, scratch + "-none").count() == 0


def test_a_word_is_remembered_once_however_it_is_spelled():
    path = tokens.vocabulary_path("word_bpe_49k.json")
    texts = ["The thermal, THE Thermal. the\tTHERMAL", "Größe, größe", ""]
    ids, library = token_files.WordIds(path), Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids.of([t.encode() for t in texts])] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(w for w in ids.known if w.decode().isascii()) == [b"", b",", b".", b"the", b"thermal"]


def aligned(text, a, b, spelled):
    """Ids of both sides, links and groups of a text by walking over both token lists, or None."""
    if not text:
        return None
    whole, one, two = b" " + text.encode(), a.encode(" " + text, add_special_tokens=False), b.encode(text)
    parts_a = [bytes(spelled[c] for c in t) for t in one.tokens]
    parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in two for p in [b.id_to_piece(i)]]
    if b"".join(parts_a) != whole or b"".join(parts_b) != whole:
        return None
    links, groups, i, j, end_a, end_b, group = [], [], 0, 0, 0, 0, ([], [])
    while i < len(parts_a):
        links.append((one.ids[i], two[j]))
        next_a, next_b = end_a + len(parts_a[i]), end_b + len(parts_b[j])
        if next_a <= next_b:
            group[0].append(str(one.ids[i]))
            i, end_a = i + 1, next_a
        if next_b <= next_a:
            group[1].append(str(two[j]))
            j, end_b = j + 1, next_b
        if next_a == next_b:
            groups.append("|".join(map(",".join, group)))
            group = ([], [])
    return len(one.ids), len(two), links, groups


@pytest.mark.parametrize("slice_pairs", [1 << 22, 700])
def test_alignment_equals_a_walk_over_whole_texts(frame, texts, no_docs, slice_pairs, monkeypatch):
    monkeypatch.setattr(alignment, "KEPT_BYTES", 2000)
    a, b = Tokenizer.from_file(tokens.vocabulary_path()), SentencePieceProcessor(model_file=alignment.piece_model_path())
    a.encode_special_tokens = True
    spelled = tokens._byte_of_symbol()
    read = [(i, aligned(t, a, b, spelled)) for i, t in texts]
    counts, top = Counter(link for _, r in read if r for link in r[2]), Counter()
    for (_, second), n in counts.items():
        top[second] = max(top[second], n)
    want = [
        (i, r[0], r[1], len(r[3]), len(r[2]), sum(counts[x] == top[x[1]] for x in r[2]), sum(counts[x] for x in r[2]), ";".join(r[3]))
        if r else (i, 0, 0, 0, 0, 0, 0, "") for i, r in read
    ]
    paths = tokens.vocabulary_path(), alignment.piece_model_path()
    assert ordered(alignment.align_tokens(frame, *paths, slice_pairs=slice_pairs).collect()) == ordered(want)
    assert alignment.align_tokens(no_docs, *paths).count() == 0


def test_texts_are_cut_at_single_spaces_between_words():
    texts = ["one two", "", " a  b ", "line\n next\u3000 x", "tail\n", "a\x1c b", "end "]
    stretches, lengths = alignment.split_stretches(pd.Series([t.encode() for t in texts]))
    cut = np.split(np.array(stretches.to_pylist(), object), np.cumsum(lengths)[:-1])
    assert [c.tolist() for c in cut] == [
        ["one", "two"], [], [" a", " b "], ["line\n next\u3000 x"], ["tail\n"], ["a\x1c b"], ["end "]]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def test_sample_equals_a_direct_computation(spark, frame, texts, no_docs):
    target = ["river stone walks", "the of and river7", None, ""]
    got = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), share=40, min_words=10)
    bucket = lambda gram: zlib.crc32(gram.encode()) % 10000
    corpus, aim = (Counter(bucket(g) for t in some for g in features(t)[0]) for some in ([t for _, t in texts], target))
    total, aimed = sum(corpus.values()) + 10000, sum(aim.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * total / ((corpus[b] + 1) * aimed)))
    rows = []
    for i, text in texts:
        grams, n_words = features(text)
        weight = sum(gain(bucket(g)) for g in grams) // len(grams) if grams else 0
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((i, len(grams), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(noise))), n_words))
    assert ordered(r[:4] for r in got.collect()) == ordered(r[:4] for r in rows)
    able = sorted((-r[3], r[0]) for r in rows if r[4] >= 10 and r[0] is not None)
    drawn = sorted((r.rank, -r.score, r.doc_id) for r in got.where("rank is not null").collect())
    assert drawn == [(n + 1, *r) for n, r in enumerate(able[: 40 * len(able) // 100])]
    assert resampling.resample(no_docs, no_docs).count() == 0


def test_n_grams_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda gram: len(gram) % 2)
    grams = [b"a", b"bb", b"c", b"a", b"dd", b"bb", b"a"]
    found = resampling.Interned(grams, 1000)
    assert [int(found.count[s]) for s in found.slots] == [grams.count(g) for g in grams]
    assert [int(found.bucket[s]) for s in found.slots] == [zlib.crc32(g) % 1000 for g in grams]
