"""Scores texts for toxicity with a recurrent network over all overlapping windows of their words."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.arrow import map_texts
from hothouse.llm.bytewords import chunks
from hothouse.llm.languages import held_out
from hothouse.llm.recurrent import Adam, Inputs, Network

#: Labelled texts of each class to learn from, and windows of each used in one round.
SAMPLE, WINDOWS = 1_500, 24
STEPS, PASSES, BATCH, RATE = (100, 500), 5, 256, 0.01
#: Share of words that a lesson hides, so that the network does not lean on single words.
HIDDEN = 0.2


class Scorer(NamedTuple):
    """The network and how a text's highest window and number of windows make its score."""

    network: Network
    scale: np.ndarray


def _features(inputs: Inputs, logits: np.ndarray) -> np.ndarray:
    """Of each text: the highest logit of its windows, the logarithm of their number, and 1."""
    top = np.full(len(inputs.count), -10.0)
    np.maximum.at(top, inputs.text, logits)
    return np.stack([top, np.log1p(inputs.count), np.ones(len(top))], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression (Newton's method, slight shrinkage)."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
    return w


def _window_logits(network: Network, inputs: Inputs) -> np.ndarray:
    vectors = network.vectors(inputs)
    return np.concatenate([network.logits(vectors, inputs.windows[a: a + 4096])
                           for a in range(0, len(inputs.windows), 4096)] or [np.zeros(0, np.float32)])


def _lesson(inputs: Inputs, labels: np.ndarray, logits: np.ndarray | None, draw: np.random.Generator) -> np.ndarray:
    """Some windows of each text, in random order; of toxic texts only those that look toxic, if logits are given."""
    use = np.ones(len(inputs.text), bool)
    if logits is not None:
        top = np.full(len(labels), -np.inf)
        np.maximum.at(top, inputs.text, logits)
        use = (labels[inputs.text] == 0) | (logits >= np.minimum(0, top[inputs.text]))
    picks = np.flatnonzero(use)
    picks = picks[np.lexsort((draw.random(len(picks)), inputs.text[picks]))]
    text = inputs.text[picks]
    return draw.permutation(picks[np.arange(len(picks)) - np.searchsorted(text, text) < WINDOWS])


def fit(texts: Sequence[str], labels: np.ndarray, seed: int = 0) -> Scorer:
    """Learns from texts and their labels (0 or 1). From no text it learns that none is toxic.

    Each window has its text's label in the first rounds. After that, of a toxic
    text only the windows that look toxic count, as the others may be clean.
    """
    network, draw = Network(seed), np.random.default_rng(seed)
    adam, parts, at = Adam(network, RATE), [], 0
    for data, offsets in chunks(pa.array(texts, pa.string())):
        parts.append((Inputs(data, offsets), labels[at: at + len(offsets) - 1]))
        at += len(offsets) - 1
    windows = sum(int(np.minimum(inputs.count, WINDOWS).sum()) for inputs, _ in parts)
    steps = int(np.clip(PASSES * -(-windows // BATCH), *STEPS)) if windows else 0
    while adam.steps < steps:
        for i in draw.permutation(len(parts)):
            inputs, own = parts[i]
            chosen = _lesson(inputs, own, _window_logits(network, inputs) if adam.steps > steps // 4 else None, draw)
            for a in range(0, len(chosen), BATCH):
                some = inputs.part(chosen[a: a + BATCH])
                hidden = draw.random(some.windows.shape) < HIDDEN
                hidden[:, 0] = False
                some.windows[hidden] = len(some.words)
                adam.step(network.gradients(some, own[some.text].astype(np.float32))[1])
    x = np.concatenate([_features(inputs, _window_logits(network, inputs)) for inputs, _ in parts] or [np.zeros((0, 3))])
    return Scorer(network, _logistic(x, labels) if windows else np.array([0, 0, -30.0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                   sample: int = SAMPLE) -> Scorer:
    """A scorer from at most ``sample`` labelled texts of each class, chosen by a hash of their ids.

    Of an id that is labelled more than once, the higher label holds.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.max(label).alias("label"))
    texts = docs.where(F.length(text) > 0).select(F.col(key).alias("id"), F.col(text).alias("text"))
    order = F.xxhash64(F.col("id").cast("string"))
    rows = []
    for value in (0, 1):
        ids = known.join(texts.select("id").distinct(), "id").where(F.col("label") == value).orderBy(order, "id").limit(sample)
        rows += texts.join(ids, "id").dropDuplicates(["id"]).orderBy(order, "id").select("text", "label").collect()
    mixed = np.random.default_rng(0).permutation(len(rows))
    return fit([rows[i].text for i in mixed], np.array([rows[i].label for i in mixed], np.int64))


def score_toxicity(docs: DataFrame, scorer: Scorer, text: str = "text", keep: Sequence[str] | None = None,
                   limit: float = 0.3) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 if the score is ``limit`` or more) to each row of ``docs``.

    A text's score follows from its worst window. Null texts and texts without a
    word have no window and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def prepare():
        own = shared.value

        def compute(texts: pa.Array):
            scores = [np.zeros(0)]
            for data, offsets in chunks(texts):
                inputs = Inputs(data, offsets)
                x = _features(inputs, _window_logits(own.network, inputs)) @ own.scale
                scores.append(np.where(inputs.count > 0, 1 / (1 + np.exp(-np.clip(x, -30, 30))), 0))
            score = np.concatenate(scores)
            return score, (score >= limit).astype(np.int32)

        return compute

    return map_texts(docs, prepare, "score double, predicted int", text, keep)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each of ``documents``, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scorer = learn_toxicity(docs, labels.where(~held_out("doc_id", 4, 2)))
    return score_toxicity(docs, scorer, keep=["doc_id"]).select(
        "doc.doc_id", held_out("doc.doc_id", 4, 2).alias("held_out"), "score", "predicted")
