"""Languages of documents, as proportions of a mixture.

Each language is a distribution over hashed runs of two to four characters. A
document is taken as a mixture: expectation-maximisation estimates the share of
each language from the likelihoods of the document's runs. Of the language sets
that arise as the least language is dropped again and again, the one with the
best likelihood less a penalty for each language is chosen. How much likelier that
mixture makes the document than runs drawn evenly tells known languages from others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.arrow import map_texts
from hothouse.llm.bytewords import LOWER, chunks

SLOTS = 1 << 15
ORDERS = (2, 3, 4)
#: Texts of each language from which its distribution is learnt, and how much of the text of each.
SAMPLE = 3_000
STEPS = 20
UNKNOWN = "und"
_ASCII_LETTER = np.array([97 <= (b | 32) <= 122 for b in range(128)] + [False] * 128)


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all runs of the orders in turn (one row each), and the row of the text at each byte."""
    plain = LOWER[data]
    plain = np.where(_ASCII_LETTER[plain] | (data >= 128), plain, 32).astype(np.uint32)  # digits and marks say nothing
    value = plain.copy()
    out = np.empty((len(ORDERS), len(data)), np.uint16)
    for length in range(2, max(ORDERS) + 1):
        value[:-1] = value[:-1] * np.uint32(0x01000193) ^ np.roll(plain, 1 - length)[:-1]
        if length in ORDERS:
            mixed = (value ^ value >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            out[ORDERS.index(length)] = mixed >> np.uint32(17)
    return out, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _profile(texts: pa.Array) -> np.ndarray:
    total = np.zeros((len(ORDERS), SLOTS))
    for data, offsets in chunks(texts):
        runs, _ = _runs(data, offsets)
        total += [np.bincount(x, minlength=SLOTS) for x in runs]
    return total


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Names of the languages and log-likelihoods of each slot, from at most ``sample`` texts of each language."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    counts = known.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(float(sample)) / F.col("count"))
    chosen = known.join(F.broadcast(counts) if counts.count() < 10_000 else counts, "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0)
            for name in names.unique().to_pylist():
                found = _profile(batch.column(1).filter(pc.equal(names, name)))
                total[name] = total.get(name, 0) + found
        for name, x in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * x.size, "slot": np.arange(x.size, dtype=np.int32), "n": x.ravel()})

    slots = chosen.mapInArrow(count, "lang string, slot int, n double").where("n > 0").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = slots.groupBy("lang").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("n")).orderBy("lang").collect()
    profiles = np.full((len(table), len(ORDERS), SLOTS), 0.5)
    for i, row in enumerate(table):
        profiles[i].reshape(-1)[row.slots] += row.n
    return [r.lang for r in table], np.log(profiles / profiles.sum(axis=2, keepdims=True)).astype(np.float32)


def shares(chances: np.ndarray, texts: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the languages in each text, and the log-likelihood of its windows in that mixture.

    ``chances``: likelihood of each window (rows) in each language; ``texts``:
    the first window of each text, none of which is empty. ``penalty``:
    log-likelihood that another language must bring.
    """
    of = np.repeat(np.arange(len(texts)), np.diff(np.append(texts, len(chances))))
    active = np.ones((len(texts), chances.shape[1]), bool)
    best, chosen = np.full(len(texts), -np.inf), np.zeros(active.shape)
    likelihood = np.zeros(len(texts))
    for size in range(chances.shape[1], 0, -1):
        part = active / size
        for _ in range(STEPS if size > 1 else 0):
            mixed = chances * part[of]
            part = np.add.reduceat(mixed / mixed.sum(axis=1, keepdims=True), texts, axis=0)
            part /= part.sum(axis=1, keepdims=True)
        whole = np.add.reduceat(np.log((chances * part[of]).sum(axis=1)), texts)
        value = whole - penalty * size
        better = value > best
        best[better], chosen[better], likelihood[better] = value[better], part[better], whole[better]
        active[np.arange(len(texts)), np.where(active, part, np.inf).argmin(axis=1)] = False
    return chosen, likelihood


def _letters(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)


def _infer(texts: pa.Array, profiles: np.ndarray, window: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each text, and its log-likelihood above that of evenly drawn runs.

    Windows of some characters are the units that the mixture draws.
    """
    table = [np.ascontiguousarray(x.T) for x in profiles.transpose(1, 0, 2)]
    out, fits = [np.zeros((0, profiles.shape[0]))], [np.zeros(0)]
    for data, offsets in chunks(texts, 1 << 19):
        runs, _ = _runs(data, offsets)
        parts = -(-np.diff(offsets) // window)
        found, fit = np.zeros((len(parts), profiles.shape[0])), np.diff(offsets) * np.log(SLOTS)
        if parts.any():
            edges = np.repeat(offsets[:-1] - (np.cumsum(parts) - parts) * window, parts) + np.arange(parts.sum()) * window
            level = sum(np.add.reduceat(t[x], edges, axis=0) for t, x in zip(table, runs, strict=True)) / len(table)
            top, first = level.max(axis=1).astype(float), (np.cumsum(parts) - parts)[parts > 0]
            found[parts > 0], likelihood = shares(np.exp(np.maximum(level - top[:, None], -60)), first, penalty)
            fit[parts > 0] += likelihood + np.add.reduceat(top, first)
        out.append(found)
        fits.append(fit)
    return np.concatenate(out), np.concatenate(fits)


def detect_languages(docs: DataFrame, learnt: tuple[list[str], np.ndarray], text: str = "text", keep: Sequence[str] | None = None,
                     window: int = 64, penalty: float = 4.0) -> DataFrame:
    """Adds ``lang_pred``, ``score``, ``languages`` (name and share of each language chosen, the largest first) and ``fit``.

    ``fit`` is the log-likelihood of the text in its languages above that of evenly
    drawn runs: far below 0, the text is in none of them. Texts that are null or
    hold no letter are ``und`` with score and fit 0 and no languages, as are all
    texts if nothing was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learnt)

    def prepare():
        names, profiles = shared.value

        def compute(texts: pa.Array):
            known = _letters(texts) & bool(names)
            found, fit = _infer(texts, profiles, window, penalty) if names else (np.zeros((len(texts), 0)), np.zeros(len(texts)))
            lists = [[{"lang": names[i], "share": float(x[i])} for i in np.argsort(-x, kind="stable") if x[i] > 0] if k else []
                     for x, k in zip(found, known, strict=True)]
            return ([x[0]["lang"] if x else UNKNOWN for x in lists], [min(1.0, x[0]["share"]) if x else 0.0 for x in lists], lists,
                    np.where(known, fit, 0.0))

        return compute

    return map_texts(docs, prepare, "lang_pred string, score double, languages array<struct<lang:string,share:double>>, fit double",
                     text, keep)


def held_out(key: str | Column, folds: int, fold: int) -> Column:
    """Whether a row is kept from learning: by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of each of ``documents``, learnt from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    out = held_out("doc_id", 3, 1)
    found = detect_languages(docs, learn_languages(docs.where(~out)), keep=["doc_id"])
    return found.select("doc.doc_id", held_out("doc.doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "languages")


def in_known_language(docs: DataFrame, least: float = 0.3, misfit: float = 30.0) -> DataFrame:
    """The documents, with their own columns, of which one language makes up ``least`` or more.

    Documents that evenly drawn runs explain better than the learnt languages, by
    a log-likelihood of more than ``misfit``, go too: they are in another language
    or in none. A few unknown words are too little evidence for that.
    """
    return detect_languages(docs, learn_languages(docs)).where((F.col("score") >= least) & (F.col("fit") >= -misfit)).select("doc.*")
