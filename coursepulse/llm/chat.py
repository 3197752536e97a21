"""Format conversations as training text, with typed content parts and a loss mask.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens them in order. Text is escaped so that no control string in it can be
taken for the template's; each other part becomes a numbered placeholder, and
its reference and the tokens that it will expand to are recorded beside the
text. The loss mask covers the texts of the answering role only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.frames import bound_batches

START, END = "<|im_start|>", "<|im_end|>"
ANSWERS = "assistant"
PARTS = "array<struct<type: string, text: string, ref: string, size: long>>"
"""A turn's content. ``size`` is pixels for an image, milliseconds for audio, pages for a document."""


def escape(text: str) -> str:
    """``text`` without ``<|``, from which :func:`unescape` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


class Attachment(NamedTuple):
    number: int
    kind: str
    ref: str | None
    tokens: int


class Flatten:
    """Visits content parts in order and writes each as text."""

    pixels_a_token, tokens_a_second, tokens_a_page = 28 * 28, 25, 1500

    def __init__(self) -> None:
        self.attachments: list[Attachment] = []

    def visit(self, part: dict) -> str:
        method = getattr(self, f"visit_{part['type'] or 'text'}", None)
        if method is None:
            raise ValueError(f"unknown content part {part['type']!r}")
        return method(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        return self._placeholder(part, -(-(part["size"] or 0) // self.pixels_a_token))

    def visit_audio(self, part: dict) -> str:
        return self._placeholder(part, -(-(part["size"] or 0) * self.tokens_a_second // 1000))

    def visit_document(self, part: dict) -> str:
        return self._placeholder(part, (part["size"] or 0) * self.tokens_a_page)

    def _placeholder(self, part: dict, tokens: int) -> str:
        self.attachments.append(Attachment(len(self.attachments), part["type"], part["ref"], max(1, tokens)))
        return f"<|{part['type']}_{len(self.attachments) - 1}|>"


def format_turns(turns: list[tuple[str | None, list[dict]]]) -> tuple[str, list[tuple[int, int]], list[Attachment]]:
    """The conversation's text, the ``[start, end)`` of each answer in it, and its attachments."""
    out, spans, at, visitor = [], [], 0, Flatten()
    for role, parts in turns:
        head = f"{START}{escape(role or '').replace('\n', '\\n')}\n"
        body = "".join(map(visitor.visit, parts))
        if role == ANSWERS:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans, visitor.attachments


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation; placeholders stay in the text."""
    return [(unescape(role), unescape(body)) for role, body in re.findall(
        re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", text, flags=re.DOTALL)]


def text_part(text: str | Column) -> Column:
    """A plain text as the only part of a turn's content."""
    text = F.col(text) if isinstance(text, str) else text
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"),
                            none.cast("long").alias("size"))).cast(PARTS)


def format_conversations(turns: DataFrame, content: str | Column, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role") -> DataFrame:
    """One row for each conversation: ``id_col, n_turns, formatted, loss_spans, attachments, expanded_tokens``.

    ``content`` holds each turn's parts (see PARTS); null content is a turn
    without parts, a null text an empty one and a null role an empty role. Turns
    are ordered by ``turn_col`` (null first), equal ones by role and content;
    repeated rows are repeated turns. Rows without an id form one conversation.
    ``loss_spans`` are ``[start, end)`` in code points of ``formatted``.
    ``expanded_tokens`` is what the attachments add when placeholders are replaced.
    """
    bound_batches(turns.sparkSession)

    @F.pandas_udf(
        "formatted string, loss_spans array<struct<start: long, end: long>>,"
        " attachments array<struct<number: int, kind: string, ref: string, tokens: long>>, expanded_tokens long"
    )
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for rows in part:
                text, spans, files = format_turns([(r["role"], list(r["content"]) if r["content"] is not None else []) for r in rows])
                out.append((text, [dict(start=a, end=b) for a, b in spans], [f._asdict() for f in files], sum(f.tokens for f in files)))
            yield pd.DataFrame(out, columns=["formatted", "loss_spans", "attachments", "expanded_tokens"])

    content = F.col(content) if isinstance(content, str) else content
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), content.cast(PARTS).alias("content"))
    grouped = turns.select(F.col(id_col).alias("id"), turn.alias("turn")).groupBy("id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    return grouped.select("id", F.size("turns").cast("long").alias("n_turns"), of("turns").alias("chat")).select(
        F.col("id").alias(id_col), "n_turns", "chat.*")


def read_conversations(chats: DataFrame) -> DataFrame:
    """``chats`` with ``turns`` (role and text of each) and ``loss_text``, both read back from ``formatted``."""

    @F.pandas_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def of(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": r, "text": t} for r, t in read_turns(x)] for x in texts],
            "loss_text": ["".join(unescape(x[s["start"] : s["end"]]) for s in ss) for x, ss in zip(texts, spans)],
        })

    return chats.withColumn("back", of("formatted", "loss_spans")).select(*chats.columns, "back.*")
