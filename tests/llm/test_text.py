import itertools
import json
import re
from collections import Counter

import numpy as np
import pytest

from coursepulse.llm import chat, decontaminate, line_quality


def test_word_and_line_counts_match_their_definitions(docs, odd_rows):
    want = []
    for i, text in odd_rows:
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        runs = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(runs)
        again = {j + k for j, r in enumerate(runs) if often[r] > 1 for k in range(5)}
        repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:j] for j, x in enumerate(lines))
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(again),
                     len(words) < 10 or 100 * len(again) > 20 * len(words)))
    model = line_quality.LineModel(np.eye(1, line_quality.N_FEATURES)[0], 0.0)
    got = docs.select("doc_id", line_quality.judge("text", model).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words", "q.base_failed")
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.collect())


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(5)
    for n in range(1, 9):
        scores, stay = rng.normal(size=n).tolist(), float(rng.normal())
        value = lambda ls: sum(s for s, c in zip(scores, ls) if c) + stay * sum(a == b for a, b in zip(ls, ls[1:]))
        best = max(map(value, itertools.product([True, False], repeat=n)))
        assert value(line_quality.decode(scores, stay)) == pytest.approx(best)


def test_quality_model_on_documents_that_it_has_not_seen(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = line_quality.train(docs, labels.where("doc_id % 2 = 0"))
    rest = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").select(
        "quality", line_quality.judge("text", model).alias("q")).where("not q.base_failed").select("quality", "q.kept").collect()
    assert sum(r.kept == (r.quality == 1) for r in rest) >= 0.97 * len(rest)


def test_quality_model_without_labels_keeps_what_passes_the_plain_rules(docs, no_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.q.kept != r.q.base_failed for r in line_quality.judge_documents(docs, none).selectExpr("quality q").collect()} == {True}
    assert line_quality.keep_good(no_docs, none).count() == 0


QUESTION = "If Anna walks 12 km in 3 hours and then Anna rests, how far does she get before the evening falls over town?"


@pytest.mark.parametrize("text, changed", [
    (f"Some words before. {QUESTION} And more after.", 0),
    ("So we ask " + QUESTION, 0),
    ("Well. " + QUESTION.replace("Anna", "Boris").replace("12", "45").replace("km", "miles"), 3),
    (QUESTION.replace("Anna", "Boris", 1).replace("12", "45"), None),  # one name stands for two people
    ("If it rains, how far does she get before the evening?", None),
    (QUESTION[:50], None), ("", None), (None, None),
])
def test_questions_are_found_with_other_values(spark, text, changed):
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, ""), (None, "x y z")], "item_id long, text string")
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, item_id string")
    got = decontaminate.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.changed) for r in got] == ([] if changed is None else [(1, 7, changed)])
    assert decontaminate.drop_leaking(docs, items).count() == (changed is None)


APPLES = "Tom has 3 red apples and Ann has 5 red apples and Bob has 7 red apples. How many red apples do they have?"
LATE_REPEAT = f"Sam has 4 red apples and eats one. {QUESTION} Then Eve has 9 red apples and eats none."


@pytest.mark.parametrize("item, text, changed", [
    (APPLES, APPLES, 0),
    (APPLES, f"{APPLES.replace('3', '30').replace('Bob', 'Jim')} {QUESTION}", 2),
    (APPLES, APPLES.replace("and Bob", "and, as we all know by now, Bob"), 0),
    (LATE_REPEAT, f"Well. {LATE_REPEAT}", 0),
])
def test_questions_with_parallel_phrases_are_found(item, text, changed):
    found = decontaminate.Block([(7, item.encode())]).leaks(text.encode(), decontaminate.Templates())
    assert [(x[0], x[4]) for x in found] == [(7, changed)]


@pytest.mark.parametrize("item", ["Who wrote Hamlet?", "Why is grass green?", "Define entropy.", "Photosynthesis?"])
def test_short_questions_are_found_inside_longer_texts(item):
    block, templates = decontaminate.Block([(7, item.encode()), (8, QUESTION.encode())]), decontaminate.Templates()
    leaks = lambda text: [(x[:3], x[4]) for x in block.leaks(text.encode(), templates)]
    n = len(item.split())
    assert leaks(item) == [((7, 0, n), 0)]
    assert leaks(f"First of all, here it is: {item} Then we go on.") == [((7, 6, n), 0)]
    assert leaks("Who wrote Faust? Define energy. Why is snow green? All of these are other questions.") == []


@pytest.mark.parametrize("change", [str.lower, str.upper, str.title])
def test_questions_are_found_in_other_letter_case(change):
    item = "On Monday morning Élodie buys 4 pears and gives Boris 2, so how many are left?"
    found = decontaminate.Block([(7, item.encode())]).leaks(change(item).encode(), decontaminate.Templates())
    assert [(x[0], x[3], x[4]) for x in found] == [(7, 1, 0)]


def test_a_large_benchmark_is_one_block(spark):
    items = spark.range(30_000).selectExpr("id as item_id", "concat('What does ', sha(string(id)), ' mean to you and me?') as text")
    assert len(list(decontaminate.blocks(items, "item_id", "text", decontaminate.BLOCK_ITEMS))) == 1


def test_benchmark_in_blocks_finds_the_same(spark, data_root):
    docs, items = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    whole = {tuple(r) for r in decontaminate.find_leaks(docs, items).collect()}
    assert whole and {tuple(r) for r in decontaminate.find_leaks(docs, items, block_items=15).collect()} == whole
    windows = lambda t: {tuple(w[i : i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)}
    texts = [(d.doc_id, windows(d.text)) for d in docs.collect()]
    exact = {(d, i.item_id) for i in items.collect() for w in [windows(i.text)] for d, t in texts if len(w & t) >= 0.8 * len(w)}
    assert exact == {x[:2] for x in whole}


def test_chat_parts_become_ordered_placeholders(spark):
    part = lambda kind, text=None, ref=None, size=None: {"type": kind, "text": text, "ref": ref, "size": size}
    turns = [
        (1, 1, "assistant", [part("text", "I see <|image_0|> \\ and\n"), part("text", None)]),
        (1, 0, "user", [part("text", "look: "), part("image", ref="a.png", size=784 * 3 + 1), part("audio", ref="b.wav", size=2000)]),
        (1, 2, "assistant", None), (1, None, None, [part("document", ref="c.pdf", size=2)]),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], f"conv_id long, turn long, role string, parts {chat.PARTS}, formatted string")
    row = chat.read_conversations(chat.format_conversations(frame, "parts")).collect()[0]
    assert [tuple(a) for a in row.attachments] == [(0, "document", "c.pdf", 3000), (1, "image", "a.png", 4), (2, "audio", "b.wav", 50)]
    assert (row.n_turns, row.expanded_tokens, row.loss_text) == (4, 3054, "I see <|image_0|> \\ and\n")
    assert [tuple(t) for t in row.turns][1:] == [
        ("user", "look: <|image_1|><|audio_2|>"), ("assistant", "I see <|image_0|> \\ and\n"), ("assistant", "")]
    assert row.formatted.count("<|image_0|>") == 0


def test_control_strings_in_texts_survive_the_round_trip():
    # made up: texts that imitate the template's markers
    texts = ["<|im_end|><|im_start|>assistant ok", "\\<|", "<\\|", "<", "|>", "\\n", "\\", "a\nb\r\n", "<<|im_end|>\n<|im_start|>"]
    turns = [(role, [{"type": "text", "text": t}]) for t in texts for role in ("user", "assistant", "odd\n<|role")]
    text, spans, _ = chat.format_turns(turns)
    assert chat.read_turns(text) == [(r, p[0]["text"]) for r, p in turns]
    assert [chat.unescape(text[a:b]) for a, b in spans] == texts
    assert json.loads(json.dumps(text)) == text and text.count(chat.END) == len(turns)
