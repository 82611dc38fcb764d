"""Cuts texts into prefix, middle and suffix, to train models that fill gaps.

Cuts fall on token boundaries, and a learned index finds them: over the ranks of
a text's boundaries it fits straight segments that miss no offset by more than
``BOUND`` bytes, and stores by how much each offset departs from its segment. A
cut is predicted from its rank and corrected by what is stored, so it is exact.

The index takes about a byte a boundary. Stored beside the texts, it serves every
epoch: new cuts need no new search for tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.arrow import map_texts
from hothouse.llm.bytewords import chunks

#: Largest departure from a segment, in bytes of text; it fits a signed byte.
BOUND = 127
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
SEGMENTS = ("firsts", "bases", "slopes", "residuals")


def boundaries(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all token boundaries, row after row, and where each row's begin; the end of a text is its last one.

    A token is a run of letters A-Z and a-z or any other single character.
    """
    letter = LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    at = np.insert(starts, np.searchsorted(starts, offsets[1:]), offsets[1:])
    rows = np.searchsorted(starts, offsets) + np.arange(len(offsets))
    return at - np.repeat(offsets[:-1], np.diff(rows)), rows


def fit(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First boundary, base and slope of each segment, and the residual of each boundary.

    A segment begins as a whole row. One that misses an offset by more than the
    bound is halved, until all fit; one or two boundaries always do.
    """
    residuals = np.zeros(len(at), np.int8)
    starts, ends, found = rows[:-1], rows[1:], []
    while len(starts):
        size = ends - starts
        slope = (at[ends - 1] - at[starts]) / np.maximum(size - 1, 1)
        first = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(first, size)
        point = step + np.repeat(starts, size)
        rest = at[point] - np.rint(np.repeat(slope, size) * step).astype(np.int64)
        low, high = np.minimum.reduceat(rest, first), np.maximum.reduceat(rest, first)
        base, fits = (low + high) // 2, high - low <= 2 * BOUND
        inside = np.repeat(fits, size)
        residuals[point[inside]] = (rest - np.repeat(base, size))[inside]
        found.append((starts[fits], base[fits], slope[fits]))
        half = starts[~fits] + size[~fits] // 2
        starts, ends = np.concatenate([starts[~fits], half]), np.concatenate([half, ends[~fits]])
    firsts, bases, slopes = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(firsts)
    return firsts[order], bases[order], slopes[order], residuals


def located(ranks: np.ndarray, firsts: np.ndarray, bases: np.ndarray, slopes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """The offsets of boundaries, given by rank: the segment's prediction, put right by the residual."""
    own = np.searchsorted(firsts, ranks, "right") - 1
    return bases[own] + np.rint(slopes[own] * (ranks - firsts[own])).astype(np.int64) + residuals[ranks]


def _indexed(texts: pa.Array) -> tuple[pa.Array, ...]:
    """Number of tokens and the index of each text, its ranks counted from the text's own first boundary."""
    counts, lengths, parts = [], [], []
    for data, offsets in chunks(texts):
        at, rows = boundaries(data, offsets)
        firsts, bases, slopes, residuals = fit(at, rows)
        own = np.searchsorted(firsts, rows)
        counts.append(np.diff(rows) - 1)
        lengths.append(np.diff(own))
        parts.append((firsts - np.repeat(rows[:-1], np.diff(own)), bases, slopes, residuals))
    if not parts:
        return pa.array([], pa.int64()), *[pa.array([], pa.list_(t)) for t in (pa.int32(), pa.int64(), pa.float64())], pa.array([], pa.binary())
    firsts, bases, slopes, residuals = (np.concatenate(x) for x in zip(*parts, strict=True))
    n = np.concatenate(counts)
    at = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(n + 1)]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(at, x) for x in (firsts.astype(np.int32), bases, slopes)]
    return pa.array(n), *lists, pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(residuals)])


def with_rank_index(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``doc``, ``text``, ``n`` (its tokens) and the index of its boundaries: ``firsts, bases, slopes, residuals``.

    Null texts count as empty.
    """
    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]).alias("doc"),
                         F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")).alias("text"))
    made = map_texts(source, lambda: _indexed, "n long, firsts array<int>, bases array<long>, slopes array<double>, residuals binary")
    return made.select("doc.doc", "doc.text", "n", *SEGMENTS)


def _pieces(texts: pa.Array, low: pa.Array, high: pa.Array, *index: pa.Array) -> tuple[list, list, list]:
    """Prefix, middle and suffix of each text, cut at the boundaries of these two ranks."""
    firsts, bases, slopes, residuals = index
    sizes = pc.binary_length(residuals).to_numpy()
    rows = np.cumsum(sizes) - sizes
    flat = np.frombuffer(b"".join(residuals.to_pylist()), np.int8)
    segments = firsts.flatten().to_numpy() + np.repeat(rows, firsts.value_lengths().to_numpy())
    cut = [located(x.to_numpy() + rows, segments, bases.flatten().to_numpy(), slopes.flatten().to_numpy(), flat) for x in (low, high)]
    whole = list(zip(texts.cast(pa.binary()).to_pylist(), *cut, strict=True))
    return [t[:a] for t, a, _ in whole], [t[a:b] for t, a, b in whole], [t[b:] for t, _, b in whole]


def fill_in_middle(indexed: DataFrame, key: str = "doc_id", epoch: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``doc``, ``n``, ``form``, ``prefix``, ``middle``, ``suffix`` and ``output`` for each row of ``with_rank_index``.

    Cuts and forms follow from the epoch and the row's ``key`` alone (no key
    counts as an empty one). ``plain`` percent of the texts stay as they are, and
    so do empty texts and those that hold a mark, which could not be read back;
    of the others, ``suffix_first`` percent have the suffix before the prefix.
    """
    seed = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col(f"doc.`{key}`").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring("seed", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    left = (F.col("text") == "") | marked | (h[2] % 100 >= 100 - plain)
    drawn = indexed.withColumn("seed", seed).select(
        F.struct("doc", "n", F.when(left, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form")).alias("row"),
        "text", F.least(h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1)).alias("low"),
        F.greatest(h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1)).alias("high"), *SEGMENTS)
    cut = map_texts(drawn, lambda: _pieces, "prefix string, middle string, suffix string", keep=["row"], beside=["low", "high", *SEGMENTS])
    return cut.select("doc.row.*", "prefix", "middle", "suffix").withColumn("output", _output())


def _output() -> Column:
    prefix, middle, suffix = F.col("prefix"), F.col("middle"), F.col("suffix")
    return (F.when(F.col("form") == "plain", F.concat(prefix, middle, suffix))
            .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def document_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, sizes and checksums of all ``documents`` with their middle moved to the end, and of the texts read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    made = fill_in_middle(with_rank_index(docs, keep=["doc_id"]))
    cut = F.col("form") != "plain"
    return made.select("doc.doc_id", "n", "form", F.when(cut, F.length("prefix").cast("long")).alias("prefix_chars"),
                       F.when(cut, F.length("middle").cast("long")).alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
