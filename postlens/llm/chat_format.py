"""Chat formatting: conversations to training text, token ids and a loss mask.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings inside roles and texts are escaped reversibly: every ``<``, any
backslashes, ``|`` gets one more backslash, so no ``<|`` of a text survives
and taking one backslash away gives the text back.  The three marks are
single special tokens, therefore no token crosses the edge of a turn's text.

A conversation is rendered whole and encoded once with character offsets;
a binary search of each token's start among the sorted spans of assistant
texts yields the mask.

Turns are ordered by turn, role and text (nulls first); repeated rows are
kept.  Null roles and texts count as empty, rows without a conversation id
form one conversation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import AddedToken, Tokenizer, pre_tokenizers, processors

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTROL = re.compile(r"<(\\*)\|")
SCHEMA = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("formatted", T.StringType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("loss_mask", T.ArrayType(T.BooleanType())),
        T.StructField("loss_spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    ]
)


@lru_cache(maxsize=2)
def chat_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in (START, SEPARATOR, END)])
    return tokenizer


def escape(text: str) -> str:
    return CONTROL.sub(r"<\1\\|", text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans of its assistant texts in it."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, body = f"{START}{escape(turn['role'] or '')}{SEPARATOR}", escape(turn["text"] or "")
        at += len(head)
        if turn["role"] == "assistant":
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), spans


def loss_mask(tokens: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[dict]]:
    """Which tokens (rows of start, end) lie in a span, and the characters that they cover."""
    if not spans or not len(tokens):
        return np.zeros(len(tokens), bool), []
    edges = np.array(spans)
    turn = np.searchsorted(edges[:, 0], tokens[:, 0], side="right") - 1
    mask = (turn >= 0) & (tokens[:, 0] < edges[turn, 1])
    steps = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
    return mask, [{"start": int(tokens[a, 0]), "end": int(tokens[b - 1, 1])} for a, b in steps.reshape(-1, 2)]


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: ``formatted`` text, ``token_ids``, ``loss_mask`` and the ``loss_spans`` it covers."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = conversations.sparkSession.sparkContext.broadcast(f.read())
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(definition.value)
        for batch in batches:
            rows = []
            for conv_id, said in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist(), strict=True):
                text, spans = render(said)
                coded = tokenizer.encode(text, add_special_tokens=False)
                mask, covered = loss_mask(np.array(coded.offsets, np.int64).reshape(-1, 2), spans)
                rows.append({"conv_id": conv_id, "formatted": text, "token_ids": coded.ids, "loss_mask": mask.tolist(), "loss_spans": covered})
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    arrow_schema = pa.schema(
        [("conv_id", pa.int64()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())), ("loss_spans", pa.list_(span))]
    )
    return turns.select(F.col("conv_id").cast("long"), "turns").mapInArrow(run, SCHEMA)


def conversation_digests(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Turns and loss text of every conversation, read back from its formatted text and mask."""
    turn_texts = F.slice(F.split("formatted", re.escape(END), -1), 1, F.size(F.split("formatted", re.escape(END), -1)) - 1)

    def read_turn(turn: Column) -> Column:
        halves = F.split(F.substr(turn, F.lit(len(START) + 1)), re.escape(SEPARATOR), 2)
        return F.concat(unescape(halves[0]), F.lit("\n"), unescape(halves[1]), F.lit("\n"))

    covered = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["end"] - s["start"])))
    out = format_conversations(conversations, tokenizer_path).select("conv_id", "formatted", turn_texts.alias("turns"), F.array_join(covered, "").alias("loss"))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", read_turn), ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
