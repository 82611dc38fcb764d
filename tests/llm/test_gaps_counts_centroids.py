"""Fill-in-middle cuts, token counts and centroids against plain Python. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from hothouse.llm import centroids, fill_in_middle, token_counts

DRAW = random.Random(5)
TEXTS = [None, "", "a", "Ä", " ", "one two", "x<P>y", "<S><M>", "<", "é中😀́ab12  c\r\n", "word " * 40_000, "w" * 70_000 + "." * 70_000 + "é" * 3000,
         *[" ".join("".join(DRAW.choices("abcé中.1", k=DRAW.randint(1, 9))) for _ in range(DRAW.choice([3, 30, 3000]))) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows whose columns are named like results, one of them twice and one without an id."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "one two", None, None)], "doc_id long, text string, form string, n long")


def gaps_in_python(doc_id, text, epoch):
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{epoch}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    parts = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", *parts, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", *parts, f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    return len(tokens), "psm", *parts, f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"


def test_gaps_match_python_in_every_epoch(docs):
    indexed = fill_in_middle.with_rank_index(docs).cache()
    for epoch in (1, 2):
        made = fill_in_middle.fill_in_middle(indexed, epoch=epoch)
        rows = made.select("*", fill_in_middle.restored(made.output, made.form).alias("text")).collect()
        assert len(rows) == len(TEXTS) + 2 and {r.form for r in rows} == {"plain", "psm", "spm"}
        for r in rows:
            assert (r.n, r.form, r.prefix, r.middle, r.suffix, r.output) == gaps_in_python(r.doc.doc_id, r.doc.text or "", epoch)
            assert r.text == (r.doc.text or "")


def test_index_finds_every_boundary():
    text = (" ".join("ab" * DRAW.randint(1, 2) for _ in range(5000)) + "z" * 9000 + " é" * 5000 + "q " * 300).encode()
    at, rows = fill_in_middle.boundaries(np.frombuffer(text, np.uint8), np.array([0, 0, len(text), len(text)]))
    index = fill_in_middle.fit(at, rows)
    assert np.diff(rows).tolist() == [1, len(at) - 2, 1] and 3 < len(index[0]) < len(at) / 50
    assert (fill_in_middle.located(np.arange(len(at)), *index) == at).all()


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_each_distinct_text_is_encoded_once(spark, docs, tmp_path, name):
    own = token_counts.Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    count, cache = own.counter(), str(tmp_path / "cache")
    stored = lambda: spark.read.schema(token_counts.CACHE).parquet(cache).count()
    some = docs.where("doc_id < 20")
    assert token_counts.count_tokens(some, own, cache).count() == 21
    before = stored()
    assert before == len({t or "" for t in TEXTS[:20]})
    rows = token_counts.count_tokens(docs, own, cache).collect()
    assert stored() == len({t or "" for t in TEXTS}) > before and len(rows) == len(TEXTS) + 2
    assert all((r.n_bytes, r.n_tokens) == (len((r.doc.text or "").encode()), count(r.doc.text or "")) for r in rows)
    other = own._replace(data=own.data + (b"" if own.pieces else b" "))
    token_counts.count_tokens(some, other, cache)
    assert stored() == len({t or "" for t in TEXTS}) + (0 if own.pieces else before)


def test_blank_letter_counts_as_blank(spark, tmp_path):
    own = token_counts.Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    table = spark.createDataFrame([("a b  c",), ("a▁b ▁c",)], "text string")
    rows = token_counts.count_tokens(table, own, str(tmp_path / "cache")).collect()
    assert spark.read.parquet(str(tmp_path / "cache")).count() == 1
    assert [(r.n_bytes, r.n_tokens) for r in sorted(rows, key=lambda r: r.n_bytes)] == [(6, own.counter()("a b  c")), (10, own.counter()("a▁b ▁c"))]


def clusters_in_python(rows, k, rounds, scale, seed):
    rows = [(i, tuple(math.floor(scale * x) for x in v)) for i, v in rows]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in first[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        own = [min((distance(v, c), i) for i, c in enumerate(middle)) for _, v in rows]
        if turn < rounds:
            groups = [[v for (_, v), (_, c) in zip(rows, own) if c == i] for i in range(len(middle))]
            middle = [tuple(sum(x) // len(g) for x in zip(*g)) if g else c for g, c in zip(groups, middle)]
    return sorted(((i, c, d) for (i, _), (d, c) in zip(rows, own)), key=repr), middle


@pytest.mark.parametrize(("size", "k", "scale"), [(1.0, 7, 256), (1.0, 1, 2), (1.0, 900, 256), (5e5, 7, 256)])
def test_clusters_match_python(spark, size, k, scale):
    draw = np.random.default_rng(3)
    around = draw.standard_normal((9, 4))
    good = [(i, (size * (around[i % 9] + 0.3 * draw.standard_normal(4))).tolist()) for i in range(500)]
    good += [good[3], good[3], (None, good[4][1]), (7, good[5][1]), (600, [0.0] * 4), *[(700 + i, [1.0] * 4) for i in range(90)]]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [None] * 4), (904, [float("nan")] * 4), (905, [float("-inf"), 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([*good, *odd], "vec_id long, embedding array<double>").withColumnRenamed("vec_id", "id")
    found, middle = centroids.cluster_vectors(table, k, dims=4, scale=scale, key="id")
    expected, last = clusters_in_python(good, k, 5, scale, 2)
    assert sorted(map(tuple, found.collect()), key=repr) == expected
    assert middle.tolist() == [list(c) for c in last]


def test_huge_components_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [1e300, 1.0])], "vec_id long, embedding array<double>")
    found, middle = centroids.cluster_vectors(table, 2, dims=2)
    assert found.count() == 3 and len(middle) == 2
    assert centroids.cluster_vectors(table.limit(0))[0].count() == 0


def test_only_expired_gaps_are_compared():
    vectors = np.array([[0, 0], [1, 0], [9, 0], [100, 0], [101, 0]])
    block = centroids.Block(vectors, [[], []])
    now = centroids.Round(np.array([[0, 0], [20, 0]]), np.zeros(2))
    totals = block.reassign(now)
    assert totals.tolist() == [[10, 0, 3], [201, 0, 2]]
    near = centroids.Round(now.centroids + [[1, 0], [0, 0]], now.drift + 1)
    tops = [heap[0][0] for heap in block.heaps]
    assert not block.reassign(near).any() and [heap[0][0] for heap in block.heaps] == tops  # no gap is used up
    far = centroids.moved(now, totals)
    assert far.centroids.tolist() == [[3, 0], [100, 0]] and not block.reassign(far).any()
