"""Byte-level BPE: whole texts to token ids and back to their bytes.

The vocabulary is a local rank file (one base64 token and its rank per
line).  It is read once where the job starts and sent to the executors, so
they need no copy of the file.  Long texts are cut where the split pattern
always has a boundary: in front of a space that follows a non-space.  No
match of the pattern spans such a place, so the ids are those of the whole
text while the tokenizer only ever sees bounded pieces.

A long run of white space is one match, which the pattern can't find in a run
of a million characters: it would have to step back from the end.  Such runs
are cut out where the match would end and are encoded by a simpler pattern.

Null texts count as empty: no ids, no bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.texts import map_texts, read_documents

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 100_000
BOUNDARY = re.compile(r"\S(?= )")
# What the pattern's \s stands for.
SPACES = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@lru_cache(maxsize=4)
def encoding(ranks_file: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer for the content of a rank file; kept for later tasks of the same worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size - 1)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def around_spaces(text: str, size: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """``text`` in parts, and whether each is one match out of a run of over ``size`` white spaces.

    The match is the whole run at the end of a text, and leaves one character
    to what follows elsewhere.
    """
    start = 0
    for run in re.finditer(SPACES + "{%d,}" % (size + 1), text) if len(text) > size else ():
        end = run.end() - (run.end() < len(text))
        yield text[start : run.start()], False
        yield text[run.start() : end], True
        start = end
    yield text[start:], False


def encode(ranks_file: bytes, text: str | None) -> np.ndarray:
    normal, spaces = encoding(ranks_file), encoding(ranks_file, r"\s+")
    parts = []
    for part, is_space in around_spaces(text or ""):
        parts += [spaces.encode_to_numpy(part)] if is_space else [normal.encode_to_numpy(p, disallowed_special=()) for p in pieces(part)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def tokenize(docs: DataFrame, ranks_path: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Replace the text by ``token_ids`` and, if asked for, ``decoded``: the bytes those ids stand for."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        tokenizer = encoding(ranks.value)

        def compute(texts: list) -> list:
            ids = [encode(ranks.value, t) for t in texts]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            back = [[tokenizer.decode_bytes(x.tolist()) for x in ids]] if decode else []
            return [pa.ListArray.from_arrays(offsets, flat), *back]

        return compute

    fields = [("token_ids", T.ArrayType(T.IntegerType()), pa.list_(pa.int32())), ("decoded", T.BinaryType(), pa.binary())]
    return map_texts(docs, make, fields if decode else fields[:1], text, drop=(text,))


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return tokenize(docs, ranks_path(), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
