"""Text operators against brute force, round trips and odd rows. All texts, ids and numbers are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hothouse.llm import chat, decontamination, embedding_duplicates, language_model, languages, mixing, near_duplicates
from hothouse.llm import personal_data, recurrent, sharding, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with near copies, repeated rows and ids, nulls and empty texts, and columns named like results."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 3, 5, 40, 400]))) for _ in range(40)]
    for text in texts[:12]:
        own = text.split()
        for _ in range(3):
            own[draw.randrange(len(own))] = "changed"
            texts.append("\n".join(own))
    texts += [None, "", " \t\n", "!!!", "ÄÖ ß 中文 \x85 A", "long " * 20_000, *texts[:3]]
    rows = [(i, t, draw.choice(["en", "fr", None]), draw.choice(["a", "b", None]), 1, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[5], (None, texts[1], None, None, None, None, None)], DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r.text)) else set() for r in rows]
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) * 10 >= len(sets[a] | sets[b]) * 8:
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    names = {r: min((x.doc_id for x, y in zip(rows, root) if y == r and x.doc_id is not None), default=None) for r in root}
    expected = sorted(((x.doc_id, len(s), names[r]) for x, s, r in zip(rows, sets, root)), key=repr)
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected
    left = near_duplicates.one_of_each_group(docs)
    assert left.columns == docs.columns and left.count() == len({x for _, _, x in expected})


def test_texts_without_or_with_shared_ids(spark):
    """Near copies without an id are linked; different texts with one id both stay."""
    draw = random.Random(8)
    page = lambda: [f"w{draw.randrange(10_000)}" for _ in range(100)]
    a, b, c = page(), page(), page()
    rows = [(None, " ".join(a)), (None, " ".join([*a[:99], "end"])), (5, " ".join(b)), (5, " ".join(c)), (5, " ".join(c)), (6, " ".join([*c[:99], "end"])),
            (7, None), (7, "")]
    left = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    own = {t: n for n, texts in {"a": rows[:2], "b": rows[2:3], "c": rows[3:6]}.items() for _, t in texts}
    assert sorted(own.get(r.text, str(r.text)) for r in left) == ["", "None", "a", "b", "c"]


def test_shortened_copy_finds_its_only_partner(spark):
    """A copy cut to just under a full sketch, among longer versions of which one alone is similar to it."""
    draw, texts = random.Random(4), []
    for page in range(3):
        body = [f"p{page}w{i}" for i in range(303)]
        for edits in [*[draw.sample(range(10, 240), 2) for _ in range(12)], [262, 272, 282, 292]]:
            texts.append(" ".join(f"new{len(texts)}" if i in edits else w for i, w in enumerate(body)))
        texts.append(" ".join(body[:253]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()}
    assert found == {i: i // 14 * 14 for i in range(len(texts))}


def test_passages_match_brute_force(spark, docs):
    body = [r.text for r in docs.orderBy("doc_id").collect() if r.text]
    items = [(1, " ".join(body[3].split()[:15])), (2, "a b"), (3, None), (4, "Ö ß"), (5, body[4][:200]), (5, body[4][:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for row in docs.collect():
        own, hit, found = split(row.text), set(), set()
        for item, text in items:
            n = min(10, len(sought := split(text)))
            windows = {tuple(sought[i:i + n]) for i in range(len(sought) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        expected.append((row.doc_id, len(own), len(hit), sorted(found)))
    for size in (1 << 20, 100):
        rows = decontamination.find_passages(docs, benchmark, block_bytes=size).collect()
        got = [(r.doc.doc_id, r.n_words, sum(h.last - h.first + 1 for h in r.hits), r["items"]) for r in rows]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_strict_personal_data_matches_python(spark):
    texts = ["a@b.com_x@y.org, +1 (269) 555-3296 4524132", "1.2.3.4.5 999.1.1.1 001.02.3.4", "4111 1111 1111 1111x4111111111111112",
             "é€ 😀 mail: joe.doe@mail.example.com +49 30 1234567", "", None, "1" * 5000, "a" * 5000 + "@", "1 " * 4000]
    strict = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
              "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in match.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(table).collect():
        expected = [(i, m.start(), m.end()) for i, (kind, p) in enumerate(strict.items())
                    for m in re.finditer(p, row.doc.text or "") if holds(kind, m[0])]
        assert [tuple(s) for s in row.strict] == expected and set(map(tuple, row.spans)) >= set(expected)
    shown = table.where("doc_id = 3").select(personal_data.redacted(F.col("text"), F.expr(
        "array(named_struct('kind', 0, 'start', 11, 'end', 39))"))).first()[0]
    assert shown == "é€ 😀 mail: [email] +49 30 1234567"[:11] + "[email]" + texts[3][39:]


def test_personal_data_in_other_layouts(spark):
    """All numbers and addresses are made up for the test."""
    draw, texts = random.Random(6), []
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    for i in range(150):
        texts += [f"so we met +1 ({digits(3)}) 555-{digits(4)} there", f"and then user{i}@mail.example.com wrote",
                  f"seen from 10.{i}.113.{100 + i % 100} again", f"under number {digits(16)} in the list"]
    known = len(texts)
    loose = ["1 (743) 555-3824", "joe.doe (at) example (dot) com"]
    texts += [f"so we met {x} there" for x in loose for _ in range(40)] + ["row 1700000000 of it", "look @ this. Then go"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: [r.doc.text[s.start:s.end] for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert [found[known + i] for i in range(80)] == [[x] for x in loose for _ in range(40)]
    assert [found[known + 80 + i] for i in range(2)] == [[], []]


def test_trees_learn_from_every_labelled_span(spark, monkeypatch):
    """Of 50,000 labelled spans, half teach the trees and half set the thresholds. All addresses are made up for the test."""
    learnt, fit = [], personal_data.GBTClassifier.fit

    def counted(trees, rows):
        learnt.append(rows.agg(F.sum("weight") if "weight" in rows.columns else F.count("*")).first()[0])
        return fit(trees, rows)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", counted)
    table = spark.range(25_000).selectExpr("concat('from 10.1.1.300 by user', id, '@mail.example.com') as text")
    assert personal_data.find_personal_data(table).where("size(spans) = 1").count() == 25_000
    assert 24_000 < learnt[0] < 26_000


def test_shards_are_even_and_curve_is_continuous(spark, docs):
    cells = spark.range(512).select(*[F.expr(f"cast(id div {8 ** i} % 8 as int)").alias(f"c{i}") for i in range(3)])
    order = sorted((r[3], r[:3]) for r in cells.select("*", sharding.hilbert_index([F.col(f"c{i}") for i in range(3)], 3)).collect())
    assert [i for i, _ in order] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in itertools.pairwise(order))
    placed = sharding.document_shards(docs.drop("shard"), 7).groupBy("shard").agg(
        F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.count_distinct("slot").alias("slots")).collect()
    assert len(placed) == 7 and max(r.n for r in placed) - min(r.n for r in placed) <= 1
    assert all(r.low == 0 and r.high == r.n - 1 == r.slots - 1 for r in placed)


def test_each_property_prunes_files(spark, tmp_path):
    """Sources that begin alike are told apart, and a filter on any property needs few of the files."""
    draw = random.Random(5)
    sources = [f"https://example.org/crawl/{year}" for year in range(2000, 2008)]
    rows = [(i, "x" * draw.randrange(1, 4000), draw.choice(["de", "en", "fr", "it"]), draw.choice(sources)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    limits = sharding.text_limits(docs, {"source": F.col("source")}, 16)["source"]
    assert sorted(v for v, _ in limits) == sources and sum(k for _, k in limits) == 15
    assert sharding.text_limits(docs.limit(9), {"lang": F.lit("en")}, 16) == {"lang": [("en", 15)]}
    sharding.document_shards(docs, 64).write.parquet(f"{tmp_path}/shards")
    files = spark.read.parquet(f"{tmp_path}/shards").withColumn("size", F.length("text")).groupBy(F.input_file_name()).agg(
        *[f(c).alias(f"{c}_{f.__name__}") for c in ("lang", "source", "size", "shard") for f in (F.min, F.max)]).collect()
    assert len(files) == 64 and all(r.shard_min == r.shard_max for r in files)
    for column, value in (("lang", "fr"), ("source", sources[3]), ("size", 1000)):
        assert sum(r[f"{column}_min"] <= value <= r[f"{column}_max"] for r in files) <= 40


def test_mix_meets_targets(spark, docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 90)], "source string, source_size long")
    # b stops at three times its size; a and null share what is left as 5 to 1.
    found = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes, (5, 2, 1)).collect()}
    assert found == {"a": round(170 * 5 / 6, 6), "b": 30.0, None: round(170 / 6, 6)}
    places = spark.range(1000).select(mixing.permuted(F.col("id"), F.lit(1000).cast("long"), F.lit(5)).alias("p"))
    assert places.distinct().count() == 1000 and places.agg(F.min("p"), F.max("p")).first() == (0, 999)
    rows = mixing.mix_sources(docs, block_words=16).collect()
    taken, target = {}, {}
    for r in rows:
        own = sum(p.words for p in r.pieces)
        assert own <= 3 * r.size and r.size == len(words(r.doc.text))
        taken[r.source], target[r.source] = taken.get(r.source, 0) + own, r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_conversations_read_back(spark):
    said = ["</s>[INST] ok [/INST]", "<|end|> <\\|end|> \\</s> [\\\\INST]", "", None, "中文 😀\u0301\n\n  x ", "<|endoftext|>",
            " \t" * 600_000 + "x", "\n" * 1_000_000, "y" * 300_000]
    turns = spark.createDataFrame([(i // 3, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(said)],
                                  "conv_id long, turn long, role string, text string, ids string")
    vocab = chat.vocabulary()
    own = chat.tokenizer(vocab)
    for row in chat.format_conversations(turns, vocab).collect():
        found, _ = chat.read_turns(np.array(row.ids), own)
        part = range(row.conv_id * 3, row.conv_id * 3 + 3)
        assert found == [("assistant" if i % 2 else "user", said[i] or "") for i in part]
        ids = np.array(row.ids)[np.array(row.mask)]
        assert chat.unescaped(chat.decoded(own, ids)) == "".join(said[i] or "" for i in part if i % 2)


def check_near_vectors(spark, rows, odd=()):
    """Links and components against a comparison of all pairs; ``odd`` vectors have none."""
    table = spark.createDataFrame([*enumerate(rows.tolist()), *[(len(rows) + i, x) for i, x in enumerate(odd)]],
                                  "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        low = np.minimum(root, np.where(links, root, len(rows)).min(axis=1))
        if (low == root).all():
            break
        root = low
    found = {r.vec_id: r for r in embedding_duplicates.near_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i].n_links == links[i].sum() and found[i].component_id == root[i] for i in range(len(rows)))
    assert all(found[len(rows) + i].n_links == 0 and found[len(rows) + i].kept for i in range(len(odd)))


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((400, 16))
    rows = np.concatenate([base, base[:60] + draw.standard_normal((60, 16)) * 0.2, np.repeat(base[:1], 50, 0) * 2,
                           base[1] + draw.standard_normal((150, 16)) * 0.1])
    check_near_vectors(spark, rows, [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]])


def test_large_group_hides_no_small_ones(spark):
    """A group of 1,000 vectors beside 100 groups of three."""
    draw = np.random.default_rng(2)
    base = draw.standard_normal((1500, 32))
    rows = np.concatenate([base, np.repeat(base[1:101], 2, 0) + draw.standard_normal((200, 32)) * 0.15,
                           base[0] + draw.standard_normal((1000, 32)) * 0.2])
    check_near_vectors(spark, rows[draw.permutation(len(rows))])


def test_languages_and_mixtures(spark):
    draw = random.Random(1)
    make = lambda lang, n: " ".join("".join(draw.choices({"x": "abcde", "y": "lmnop"}[lang], k=5)) for _ in range(n))
    known = spark.createDataFrame([(i, make(lang, 50), lang) for i in range(60) for lang in "xy"], "doc_id long, text string, lang string")
    learnt = languages.learn_languages(known)
    texts = [make("x", 50), make("y", 50), make("x", 60) + " " + make("y", 40), None, "12 !", ""]
    rows = languages.detect_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), learnt).collect()
    assert [r.lang_pred for r in sorted(rows, key=lambda r: r.doc.doc_id)] == ["x", "y", "x", "und", "und", "und"]
    both = next(r for r in rows if r.doc.doc_id == 2)
    assert abs(both.score - 0.6) < 0.1 and len(both.languages) == 2


def test_language_model_counts(spark, docs):
    from collections import Counter
    count = Counter(w for r in docs.collect() for w in [*words(r.text), None])
    whole = sum(count.values()) + 0.1 * (len(count) + 1)
    for frequent in (1 << 20, 64):  # all counts broadcast, or most of them joined
        model, table = language_model.learn(docs, frequent=frequent)
        assert (model.total, model.distinct) == (sum(count.values()), len(count)) and table.count() == len(count)
        for r in language_model.score_texts(docs, (model, table)).collect():
            own = [*words(r.doc.text), None]
            assert r.n_tokens == r.n_known == len(own)
            assert r.base_score == pytest.approx(sum(np.log10((count[w] + 0.1) / whole) for w in own))
            assert r.score <= 0


def test_language_model_uses_all_counts_in_small_blocks(docs):
    scores = []
    for size in (1 << 28, 1 << 13):
        model, table = language_model.learn(docs, filter_bytes=size)
        scores.append(sorted((r.doc.doc_id or -1, r.n_tokens, r.score) for r in language_model.score_texts(docs, (model, table)).collect()))
    assert scores[0] == scores[1]
    assert model.blocks[-1] > 0


def test_network_gradients_and_learning():
    data, offsets = next(toxicity.chunks(pa.array(["the quick brown fox " * 20, "a lazy dog", "", "you fool"])))
    inputs, network = recurrent.Inputs(data, offsets), recurrent.Network(1)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    labels = np.array([0, 1, 0, 1.0])[inputs.text]
    _, grad = network.gradients(inputs, labels)
    for name, value in network.p.items():
        at = np.unravel_index(np.abs(grad[name]).argmax(), value.shape)
        losses = []
        for change in (1e-3, -2e-3):
            value[at] += change
            losses.append(network.gradients(inputs, labels)[0])
        value[at] += 1e-3
        assert grad[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-4)


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(2)
    plain = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(200)]
    texts = []
    for i in range(400):
        own = draw.choices(plain, k=draw.choice([5, 30, 90]))
        for at in draw.sample(range(len(own)), 2) if i % 2 else []:
            own[at] = draw.choice(["vile", "nasty", "rotten"])
        texts.append(" ".join(own))
    table = spark.createDataFrame([*enumerate(texts), (400, None), (401, ""), (402, "!")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(table, toxicity.learn_toxicity(table, labels)).collect()
    held = [r for r in rows if 300 <= r.doc.doc_id < 400]
    assert sum(r.predicted == r.doc.doc_id % 2 for r in held) >= 90
    assert all(r.score == 0 for r in rows if r.doc.doc_id >= 400)


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [near_duplicates.near_duplicates(none), near_duplicates.one_of_each_group(none), sharding.document_shards(none.drop("shard")),
               mixing.mix_sources(none), mixing.mixed_documents(none), personal_data.find_personal_data(none),
               languages.detect_languages(none, languages.learn_languages(none)), decontamination.find_passages(none, none, item="doc_id"),
               language_model.score_texts(none, language_model.learn(none)),
               toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)),
               embedding_duplicates.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))]
    assert [r.count() for r in results] == [0] * len(results)
