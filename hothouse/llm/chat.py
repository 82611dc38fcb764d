"""Formats conversations as token ids with a loss mask.

Each turn becomes ``TURN role BODY text END``: role and text are encoded apart,
the marks are ids beyond the vocabulary, so that no text can forge them. ANSWER
stands for BODY where the model shall learn to write the text; the mask follows
from these marks by prefix sums. Control strings inside texts, of this template
and of other common ones, get a backslash, which reading back takes away.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("<|turn|>", "<|body|>", "<|answer|>", "<|end|>")
TURN, BODY, ANSWER, END = range(4)
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|/?SYS>>|\|[a-z_]+\|>)")
LEARNT = "assistant"
#: How the vocabulary's texts are split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern can't take white space without end at once; longer runs are encoded in pieces.
GAP = re.compile(r"(\s{4096})")


def escaped(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def vocabulary(path: str | None = None) -> bytes:
    """A file of byte-level tokens and their ranks; by default that of the folder in the environment's TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def tokenizer(vocab: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in vocab.splitlines() if line)
    return tiktoken.Encoding("bytes", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encoded(own: tiktoken.Encoding, text: str) -> list[int]:
    return [i for part in GAP.split(text) if part for i in own.encode_ordinary(part)]


def decoded(own: tiktoken.Encoding, ids: np.ndarray) -> str:
    return own.decode_bytes(ids.tolist()).decode()


def loss_mask(ids: np.ndarray, first: int) -> np.ndarray:
    """Whether each id belongs to a text to learn. ``first``: id of the first mark."""
    opened = np.flatnonzero((ids == first + BODY) | (ids == first + ANSWER))
    closed = np.flatnonzero(ids == first + END)
    learnt = ids[opened] == first + ANSWER
    change = np.zeros(len(ids) + 1, np.int64)
    change[opened[learnt] + 1] += 1
    change[closed[learnt]] -= 1
    return np.cumsum(change[:-1]) > 0


def format_conversations(turns: DataFrame, vocab: bytes, learnt: str = LEARNT) -> DataFrame:
    """``conv_id``, ``ids`` and ``mask`` of each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are put in order of turn number, then role and text; repeated rows are
    turns of their own. Null roles and texts count as empty. Other columns are
    left out. Rows without a conversation id make one conversation.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocab)
    first = tokenizer(vocab).n_vocab

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(shared.value)
        for batch in batches:
            roles, texts = ([encoded(own, escaped(x or "")) for x in batch[c].to_pylist()] for c in ("role", "text"))
            ids = [[first + TURN, *r, first + (ANSWER if name == learnt else BODY), *t, first + END]
                   for r, t, name in zip(roles, texts, batch["role"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], batch["role"], pa.array(ids, pa.list_(pa.int32())), batch["hash"]],
                names=["conv_id", "turn", "role", "ids", "hash"])

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [loss_mask(x.values.to_numpy(), first) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(masks, pa.list_(pa.bool_()))], names=["conv_id", "ids", "mask"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        F.col("text").cast("string"), F.md5(F.coalesce("text", F.lit(""))).alias("hash"))
    turned = rows.mapInArrow(encode, "conv_id long, turn long, role string, ids array<int>, hash string")
    whole = turned.groupBy("conv_id").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("turn", "role", "hash", "ids"))), lambda x: x["ids"])).alias("ids"))
    return whole.mapInArrow(mask, "conv_id long, ids array<int>, mask array<boolean>")


def read_turns(ids: np.ndarray, own: tiktoken.Encoding) -> tuple[list[tuple[str, str]], str]:
    """Roles and texts that the ids hold, and the formatted text, in which marks are written out."""
    first = own.n_vocab
    marks = np.flatnonzero(ids >= first)
    parts = [decoded(own, ids[a + 1:b]) for a, b in zip(marks, np.append(marks[1:], len(ids)), strict=True)]
    turns = [(unescaped(parts[i]), unescaped(parts[i + 1])) for i in range(0, len(parts), 3)]
    return turns, "".join(MARKS[ids[m] - first] + p for m, p in zip(marks, parts, strict=True))


def conversation_digests(turns: DataFrame, vocab: bytes | None = None) -> DataFrame:
    """Formats conversations and reads them back: counts and checksums of turns and of the text to learn."""
    text = vocab or vocabulary()
    shared = turns.sparkSession.sparkContext.broadcast(text)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(shared.value)
        first = own.n_vocab
        for batch in batches:
            rows = []
            for conv, ids, mask in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["mask"], strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                found, whole = read_turns(ids, own)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
                learnt = "".join(unescaped(decoded(own, ids[a:b])) for a, b in edges.reshape(-1, 2))
                rows.append({"conv_id": conv, "n_turns": int((ids == first + END).sum()),
                             "turns_sha256": sha("".join(f"{role}\n{said}\n" for role, said in found)),
                             "loss_chars": len(learnt), "loss_sha256": sha(learnt), "formatted_chars": len(whole)})
            yield pa.RecordBatch.from_pylist(rows, schema=shape)

    shape = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return format_conversations(turns, text).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
