"""Learnt models against plain Python, and the whole preparation of a corpus. All texts and ids are made up."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hothouse.llm import chat, language_model, languages, recurrent, toxicity


def test_network_matches_plain_steps():
    """Every window's logit, computed word by word; a window with fewer words ends early."""
    texts = ["the quick brown fox " * 17, "a lazy dog", "", "you fool"]
    data, offsets = next(toxicity.chunks(pa.array(texts)))
    inputs, network = recurrent.Inputs(data, offsets), recurrent.Network(3)
    p = {k: v.astype(float) for k, v in network.p.items()}
    vectors, sigmoid = network.vectors(inputs), lambda x: 1 / (1 + np.exp(-x))
    size = recurrent.STATE

    def states(words, side):
        h, out = np.zeros(size), []
        for word in words:
            x, own = vectors[word] @ p[f"x{side}"] + p[f"c{side}"], h @ p[f"h{side}"]
            reset, keep = sigmoid(x[:size] + own[:size]), sigmoid(x[size:2 * size] + own[size:2 * size])
            h = keep * h + (1 - keep) * np.tanh(x[2 * size:] + reset * own[2 * size:])
            out.append(h)
        return out

    for window, found in zip(inputs.windows, network.logits(vectors, inputs.windows), strict=True):
        words = [w for w in window if w < len(inputs.words)]
        both = [np.append(f, b) for f, b in zip(states(words, "f"), states(words[::-1], "b")[::-1], strict=True)]
        weights = [math.exp(s @ p["attend"]) for s in both]
        pooled = sum(w * s for w, s in zip(weights, both, strict=True)) / sum(weights)
        assert found == pytest.approx(pooled @ p["out"] + p["bias"][0], abs=1e-4)


def test_windows_hold_every_short_passage_whole():
    """Any 17 words in a row lie together in some window, wherever they begin."""
    data, offsets = next(toxicity.chunks(pa.array([" ".join(f"w{i}" for i in range(203))])))
    inputs = recurrent.Inputs(data, offsets)
    order = {int(w): i for i, w in enumerate(dict.fromkeys(w for x in inputs.windows for w in x if w < 203))}
    held = [{order[int(w)] for w in x if w < 203} for x in inputs.windows]
    assert all(any(set(range(i, i + 17)) <= x for x in held) for i in range(203 - 16))


def test_mixture_is_the_likeliest():
    """No shares on a fine grid have a better likelihood, less the penalty, than those found."""
    draw = np.random.default_rng(4)
    grid = np.array([(a, b, 50 - a - b) for a in range(51) for b in range(51 - a)]) / 50
    sizes = [1, 3, 20, 60, 200]
    mixes = [(1, 0, 0), (0, 1, 0), (0.5, 0.5, 0), (0.2, 0.3, 0.5), (0.7, 0, 0.3)]
    chances = np.concatenate([np.exp(-8 * draw.random((n, 3)) * (np.arange(3) != draw.choice(3, (n, 1), p=m)))
                              for n, m in zip(sizes, mixes, strict=True)])
    starts = np.cumsum([0, *sizes[:-1]])
    found, likelihood = languages.shares(chances, starts, 4.0)
    for i, (start, n) in enumerate(zip(starts, sizes, strict=True)):
        own = chances[start:start + n]
        value = lambda x: np.log(own @ x).sum() - 4.0 * (x > 0).sum()
        assert found[i].sum() == pytest.approx(1) and likelihood[i] == pytest.approx(np.log(own @ found[i]).sum())
        assert value(found[i]) >= max(map(value, grid)) - 0.1


def made(letters: str, words: int, draw: random.Random) -> str:
    return " ".join("".join(draw.choices(letters, k=5)) for _ in range(words))


def test_unknown_languages_go(spark):
    """Texts in learnt languages stay, labelled or not; another alphabet, noise and texts without letters go."""
    draw = random.Random(1)
    rows = [(made(letters, 50, draw), lang) for _ in range(200) for letters, lang in (("abcde", "x"), ("lmnop", "y"))]
    stay = [made("abcde", 5, draw), made("lmnop", 3000, draw), "abcde new", made("abcde", 40, draw) + " " + made("lmnop", 30, draw)]
    go = [made("qrstuvwxyz", 50, draw), "мир " * 40, "12 345", "", None]
    table = spark.createDataFrame([*rows, *[(t, None) for t in stay + go]], "text string, lang string").withColumn("fit", F.lit("own"))
    left = languages.in_known_language(table)
    assert left.columns == table.columns
    assert Counter(r.text for r in left.collect()) == Counter([t for t, _ in rows] + stay)


def test_language_model_score_matches_exact_counts(spark):
    """The filter's rounding is part of the model; its rare false finds may move a score a little."""
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(vocabulary, weights=[1 / (i + 1) for i in range(400)], k=150)) for _ in range(80)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = lambda text: [*re.findall(r"\S+", text or ""), None]
    single, pairs = Counter(), Counter()
    for text in texts:
        single.update(split(text))
        pairs.update(itertools.pairwise([None, *split(text)]))
    whole = single.total() + 0.1 * (len(single) + 1)
    rounded = lambda n: n if n < 2 else 1.4 * 2 ** (n.bit_length() - 1)

    def expected(text):
        total = 0.0
        for before, word in itertools.pairwise([None, *split(text)]):
            first, second = rounded(single[before]), rounded(single[word])
            pair = min(rounded(pairs[before, word]), first, second)
            total += math.log10(min(1, (pair + 2 * (second + 0.1) / whole) / (first + 2)))
        return total

    for r in language_model.score_texts(docs, language_model.learn(docs)).collect():
        assert r.score == pytest.approx(expected(r.doc.text), rel=0.03)


def test_very_long_texts(spark):
    """A toxic passage and the language are found in texts of some megabytes."""
    draw = random.Random(3)
    plain = [made("abcdefgh", 40, draw) for _ in range(200)]
    rude = [t.replace(t.split()[20], "vile nasty") for t in plain[:100]]
    long = made("abcdefgh", 400_000, draw)
    texts = [*rude, *plain[100:], long, long[:1_200_000] + " vile nasty " + long[1_200_000:]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert scores[201] > scores[200]
    found = languages.detect_languages(docs.where("doc_id >= 200"), languages.learn_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("x", 1.0)] * 2


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vocab = chat.vocabulary()
    assert chat.format_conversations(turns, vocab).count() == chat.conversation_digests(turns, vocab).count() == 0


def test_corpus_is_prepared(spark, tmp_path):
    """One of each group of copies stays; benchmark passages, other languages and null texts go; shards are gapless."""
    draw = random.Random(5)
    clean = [made("abcde" if i % 2 else "lmnop", 60, draw) for i in range(120)]
    passage = made("abcde", 12, draw)
    near = [" ".join([*t.split()[:-1], "abcde"]) for t in clean[:10]]
    rows = [*clean, *near, clean[11], clean[12] + " " + passage, made("qrstuvwxyz", 60, draw), None, ""]
    lang = lambda i: None if i >= len(clean) else "x" if i % 2 else "y"
    spark.createDataFrame([(i, t, lang(i), "ab"[i % 2], len(t or "")) for i, t in enumerate(rows)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    first = lambda i: i - 120 if 120 <= i < 130 else 11 if i == 130 else i
    kept = {first(r.doc_id) for r in found}
    assert kept <= set(range(120)) and all(r.n_chars == len(r.text) for r in found)
    assert len({r.doc_id for r in found}) == len(kept)  # never two of one group
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert {first(r.doc_id) for r in left.collect()} == set(range(120)) and left.count() == 120
