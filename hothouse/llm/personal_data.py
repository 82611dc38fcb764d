"""Finds personal data: candidate spans, judged by gradient-boosted trees.

Spans that meet a strict rule for their kind (e-mail and IP address, payment card
and phone number) always count. Beside them, loose patterns propose overlapping
spans that a strict rule misses, such as a phone number without a plus or one that
runs into the next number. Boosted trees judge these by form and context. They are
taught on strict spans and on spans that cannot be of their kind, such as a card
number with a wrong check digit; thresholds are set on others of these.
All of it runs as SQL expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hothouse.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns. A match begins at the start of a run of its characters or where the last match ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns, of which each may propose a span within or across those of others.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.(?! [^a-z])|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}[0-9]{0,3}(?![0-9])",
    "phone": r"(?<![0-9])\+?[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: None tells the strict layout of a kind, such as the plus of a phone number, since the spans to judge lack it.
FEATURES = ("kind", "octets", "luhn", "groups", "cue", "joined", "blank_before")
_SPAN = "struct<kind:int,start:int,end:int>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds(kind: str, match: Column) -> Column:
    """What a strict match must also meet."""
    if kind == "ip":
        return match.rlike(OCTETS)
    if kind == "card":
        return (F.length(match) >= 16) & F.length(_digits(match)).between(16, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, holds: Callable[[Column], Column], made: Callable[..., Column], kind: str) -> Column:
    """``made(match, start, text before, text after)`` for each match that ``holds``, in order.

    What lies between the matches gives their places, in code points.
    """
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(between.alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.slice(between, F.lit(2), F.size(between)).alias("after"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        found = F.when(part["match"].isNotNull() & holds(part["match"]), F.concat(
            done["found"], F.array(made(part["match"], start, part["before"], part["after"])))).otherwise(done["found"])
        return F.struct((start + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"), found.alias("found"))

    none = F.expr(f"cast(array() as array<{kind}>)")
    return F.when(text.rlike(pattern), F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])).otherwise(none)


def _spans(text: Column) -> Column:
    """Strict spans, by kind and then start."""
    return F.concat(*[_matches(text, STRICT[kind], lambda m, kind=kind: _holds(kind, m), lambda m, start, *_, i=i: F.struct(
        F.lit(i).alias("kind"), start.alias("start"), (start + F.length(m)).alias("end")), _SPAN)
        for i, kind in enumerate(KINDS)])


def _candidates(text: Column) -> Column:
    """Loose spans, with their text and what stands before and after."""
    shape = "struct<kind:int,start:int,end:int,match:string,before:string,after:string>"
    return F.concat(*[_matches(text, LOOSE[kind], lambda m: F.lit(True), lambda m, start, before, after, i=i: F.struct(
        F.lit(i).alias("kind"), start.alias("start"), (start + F.length(m)).alias("end"), m.alias("match"),
        F.right(before, F.lit(16)).alias("before"), F.left(after, F.lit(1)).alias("after")), shape)
        for i, kind in enumerate(KINDS)])


def _within(x: Column, s: Column) -> Column:
    return (s["start"] <= x["start"]) & (s["end"] >= x["end"])


def _impossible(x: Column) -> Column:
    """Whether a loose span can't be of its kind, whatever its layout."""
    digits = _digits(x["match"])
    return (F.when(x["kind"] == KINDS.index("email"), ~x["match"].rlike("[A-Za-z]{2}$"))
            .when(x["kind"] == KINDS.index("ip"), ~x["match"].rlike(OCTETS))
            .when(x["kind"] == KINDS.index("card"), ~F.call_function("luhn_check", digits))
            .otherwise(~F.length(digits).between(8, 15)))


def _features(rows: DataFrame) -> DataFrame:
    match = F.col("x.match")
    return rows.select("*", F.array(*[x.cast("double") for x in (
        F.col("x.kind"), match.rlike(OCTETS), F.call_function("luhn_check", _digits(match)),
        F.size(F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0))),
        F.col("x.before").rlike(r"(?i)(?:mail|tel|phone|call|fax|card|visa|ip|host|addr)[^A-Za-z]*$"),
        F.col("x.after").rlike("[A-Za-z0-9]"), (F.col("x.before") == "") | F.col("x.before").rlike(r"\s$"),
    )]).alias("form"))


def _judged(candidates: DataFrame) -> DataFrame | None:
    """The candidates without a label that the trees choose; none if there is nothing to learn from.

    Every labelled candidate counts: one half teaches the trees, the other sets
    the thresholds. Those alike in all features are one row, weighted by their number.
    """
    columns = [F.coalesce(F.col("form")[i], F.lit(0.0)).alias(n) for i, n in enumerate(FEATURES)]
    rows = _features(candidates).select("row", "x", "label", "clear", *columns)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    half = F.pmod(F.xxhash64("x.match", "x.before", "row"), F.lit(2)).alias("half")
    forms = vector.transform(stored(rows.where("label is not null").groupBy(half, "label", *FEATURES).agg(
        F.count(F.lit(1)).alias("weight")).orderBy("half", "label", *FEATURES), "forms"))
    learn, test = forms.where("half = 0"), forms.where("half = 1")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, checkpointInterval=-1, weightCol="weight").fit(learn)
    chance = vector_to_array("probability")[1]
    limits = model.transform(test).where("label = 0").groupBy("kind").agg(F.percentile(chance, 0.99, F.col("weight")).alias("limit")).collect()
    limit = F.coalesce(F.get(F.array(*[F.lit(max([0.5, *(r["limit"] for r in limits if r["kind"] == i)]))
                                       for i in range(len(KINDS))]), F.col("x.kind")), F.lit(1.0))
    judged = model.transform(vector.transform(rows.where("clear and label is null").drop("label"))).withColumn("chance", chance)
    return judged.where((F.col("chance") >= 0.5) & (F.col("chance") > limit)).select("row", "x.kind", "x.start", "x.end", "chance")


def find_personal_data(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``doc``, ``strict`` and ``spans`` for each row: arrays of kind (index in KINDS), start and end (exclusive).

    ``spans`` holds the strict spans and what the trees add, which never overlaps
    a strict span, in order of kind and start. Null and empty texts have none.
    Without candidates of both sorts there is nothing to learn and nothing added.
    """
    names = docs.columns if keep is None else list(keep)
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    some = body.rlike("[0-9@]|[(\\[]at")
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[docs[f"`{c}`"] for c in names]).alias("doc"),
        F.when(some, _spans(body)).alias("strict"), F.when(some, _candidates(body)).alias("loose"))
        .withColumn("strict", F.coalesce("strict", F.expr(f"cast(array() as array<{_SPAN}>)"))), "spans")
    x, card, phone = F.col("x"), KINDS.index("card"), KINDS.index("phone")
    touches = lambda s: (s["start"] < x["end"]) & (s["end"] > x["start"])
    own = F.exists("strict", lambda s: (s["kind"] == x["kind"]) & touches(s))
    other = F.exists("strict", lambda s: (s["kind"] != x["kind"]) & touches(s)) | (
        (x["kind"] == phone) & F.exists("loose", lambda s: (s["kind"] == card) & _within(x, s)))
    label = (F.when(F.exists("strict", lambda s: (s["kind"] == x["kind"]) & _within(x, s)), 1.0)
             .when(~own & (other | _impossible(x)), 0.0))
    candidates = found.select("row", "strict", "loose", F.explode("loose").alias("x")).select(
        "row", "x", label.alias("label"), (~F.exists("strict", touches)).alias("clear"))
    # A number as long as a card's is no phone number either.
    candidates = candidates.union(candidates.where(x["kind"] == card).select(
        "row", x.withField("kind", F.lit(phone)).alias("x"), F.lit(0.0).alias("label"), F.lit(False).alias("clear")))
    judged = _judged(candidates)
    if judged is None:
        return found.select("doc", "strict", F.col("strict").alias("spans"))
    # Of spans that overlap, one remains: those that begin before an earlier one's end go.
    until = F.max("end").over(Window.partitionBy("row").orderBy("start", F.desc("chance"), "kind")
                              .rowsBetween(Window.unboundedPreceding, -1))
    added = (judged.withColumn("until", until).where("until is null or start >= until")
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    return found.join(added, "row", "left").select(
        "doc", "strict", F.when(F.col("added").isNull(), F.col("strict"))
        .otherwise(F.array_sort(F.concat("strict", "added"))).alias("spans"))


def _named(spans: str) -> Column:
    """``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    kinds = F.array(*map(F.lit, KINDS))
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda a, s: F.when(
        s["start"] >= a["at"], F.struct(s["end"].alias("at"), F.concat(
            a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.get(kinds, s["kind"]), F.lit("]")).alias("out")))
        .otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each of ``documents`` holds personal data."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"])
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc.doc_id", *counts, F.sha2(_named("strict"), 256).alias("base_sha256"), _named("spans").alias("spans"))
