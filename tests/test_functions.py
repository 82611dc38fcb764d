"""Column expressions on small hand-built rows, including odd ones."""

from decimal import Decimal
import hashlib
import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hothouse.functions import measures as M
from hothouse.functions import messages as MS
from hothouse.functions import timecols as T
from hothouse.operators import feed as FD


def test_parse_measure_lenient_and_strict(spark):
    texts = ["21.41", " 22.95 ", "-40.00", "+3", "15", "NaN", "abc", "", "n/a", None, "1.", ".5", "1e3", "9" * 30, "21.4\n", "21.4\u0085"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", M.parse_measure("t").alias("v"), M.parse_measure_units("t").alias("d")).collect()
    got = {r["t"]: r["v"] for r in rows}
    assert got["21.41"] == 21.41 and got[" 22.95 "] == 22.95 and got["-40.00"] == -40.0
    assert got["+3"] == 3.0 and got["15"] == 15.0
    for bad in ("NaN", "abc", "", "n/a", None, "1.", ".5", "1e3", "21.4\n", "21.4\u0085"):
        assert got[bad] is None
    # an over-long numeral cannot be summed exactly and is summed as DOUBLE
    parts = {r["t"]: r["d"] and tuple(r["d"]) for r in rows}
    assert parts["9" * 30] == (None, 1e30) and parts["21.41"] == (Decimal("21.41"), None) and parts["abc"] is None
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "t string").select(M.parse_measure_strict("t")).collect()
    ok = spark.createDataFrame([(None,), ("1.5",)], "t string").select(M.parse_measure_strict("t").alias("v"))
    assert sorted(r["v"] for r in ok.collect() if r["v"] is not None) == [1.5]


def test_exact_mean_is_null_without_values(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "1.10"), (2, "2.20"), (2, "3.30")], "k int, t string")
    out = dict(df.groupBy("k").agg(M.exact_mean(M.parse_measure_units("t")).alias("m")).collect())
    assert out[1] is None
    assert out[2] == 6.6 / 3


def test_means_keep_small_fractions_and_large_values(spark):
    df = spark.createDataFrame([(1, "21.123456"), (2, "1" + "0" * 16), (3, "9" + "0" * 14), (3, "9" + "0" * 14)], "k int, t string")
    out = dict(df.groupBy("k").agg(M.exact_mean(M.parse_measure_units("t")).alias("m")).collect())
    assert out == {1: 21.123456, 2: 1e16, 3: 9e14}


@pytest.mark.parametrize("texts", [["1" + "0" * 20, "2", "0.000000001"], ["1" + "0" * 30, "-1.5", "n/a", None], ["0.000000001", "0.000000003"],
                                   ["1" + "0" * 20, "-1" + "0" * 20, "7"]])
def test_means_count_every_numeral(spark, texts):
    """In one pass, and from sums of single values that are merged later; also where DOUBLE measures are added up."""
    values = [float(t) for t in texts if t not in ("n/a", None)]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", M.parse_measure_units("t").alias("u"), M.parse_measure("t").alias("d"))
    parts = df.groupBy("k").agg(M.total("u").alias("s"), F.count("u").alias("n"))
    found = [df.agg(M.exact_mean("u")).first()[0], df.agg(M.exact_mean(M.as_units("d"))).first()[0],
             parts.agg(M.mean_from_parts(M.total("s"), F.sum("n"))).first()[0]]
    assert found == [pytest.approx(sum(values) / len(values), rel=1e-12)] * 3


def test_truncate_utf8_keeps_whole_characters(spark):
    euro = "€" * 100  # 300 bytes
    mixed = "a" * 255 + "é"  # 257 bytes: the two-byte character must go
    df = spark.createDataFrame([(euro,), (mixed,), ("short",), (None,)], "s string")
    got = [r[0] for r in df.select(M.truncate_utf8("s", 256)).collect()]
    assert got[0] == "€" * 85 and len(got[0].encode()) == 255
    assert got[1] == "a" * 255
    assert got[2] == "short" and got[3] is None


def test_epoch_conversions_past_2038_and_before_1970(spark):
    df = spark.createDataFrame([(2147483648,), (0,), (-1,), (1583625599,), (1583625600,)], "e bigint")
    rows = df.select(T.epoch_to_timestamp("e").alias("t"), T.epoch_to_date("e").alias("d"),
                     T.epoch_hour_of_day("e").alias("h")).collect()
    assert rows[0]["t"] == datetime(2038, 1, 19, 3, 14, 8)
    assert rows[1]["d"] == date(1970, 1, 1)
    assert rows[2]["d"] == date(1969, 12, 31) and rows[2]["h"] == 23
    parts = df.select(*[v.alias(k) for k, v in T.calendar_parts(T.epoch_to_timestamp("e")).items()]).collect()
    # 2020-03-07 23:59:59 is a Saturday (6); 2020-03-08 00:00:00 a Sunday (0)
    assert parts[3]["weekday"] == 6 and parts[4]["weekday"] == 0
    assert parts[3]["date"] == 7 and parts[3]["month"] == 3 and parts[3]["year"] == 2020


def test_results_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1583625599,)], "e bigint")
        r = df.select(T.epoch_to_date("e").alias("d"), T.epoch_to_timestamp("e").alias("t")).first()
        assert r["d"] == date(2020, 3, 7) and r["t"] == datetime(2020, 3, 7, 23, 59, 59)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# Payloads below are made up for the test; they mimic feed messages, good and broken.
PAYLOADS = [
    '{"sensor_uuid":"unit-1","ambient_temperature":"21.40","humidity":"80.0000","photosensor":"800.00",'
    '"radiation_level":"300","timestamp":1746058335}',
    '{"sensor_uuid":null,"ambient_temperature":"20.00","timestamp":1746058335}',
    '{"sensor_uuid":" unit-2 ","meta":{"fw":"1.2","tags":[1,2]},"sensor_number":99,"reading_id":"old",'
    '"ambient_temperature":17.53,"note":"café Δt"}',
    '{"sensor_uuid":"a\\"b","timestamp":1746058335}',
    '[1,2]', 'not json', '', '{"sensor_uuid":"x"', 'null', '"unit-00ff"', '{"a":1}', '{"a":1} x', '   ',
    '1],[2', '{"sensor_uuid":"y"}],[0', ' {"sensor_uuid":"z"} ', '{"a":NaN}', '{"a":01}',
]
EXPECTED_REASON = [None, None, None, None, "not_object", "not_json", "not_json", "not_json", "not_object",
                   "not_object", "no_sensor_uuid", "not_json", "not_json", "not_json", "not_json", None,
                   "not_json", "not_json"]


def _expected_enrichment(payload):
    obj = json.loads(payload)
    h = hashlib.md5(payload.encode("utf-8")).hexdigest()
    sensor = 1 + int(h[:8], 16) % 134
    uuid = json.dumps(obj["sensor_uuid"], ensure_ascii=False, separators=(",", ":")).replace('"', "")
    rid = f"{uuid}-{sensor}{100 + int(h[8:16], 16) % 999}"
    line = {k: v for k, v in obj.items() if k not in ("sensor_uuid", "radiation_level", "sensor_number",
                                                       "reading_id")}
    line.update({"sensor_number": sensor, "reading_id": rid})
    return sensor, rid, line


def test_classify_and_enrich_against_python(spark):
    rows = [(i, "greenhouse-telemetry", "message", datetime(2025, 5, 1, 10, 59, 59), p)
            for i, p in enumerate(PAYLOADS)]
    feed = spark.createDataFrame(rows, "msg_seq long, channel string, event_kind string, "
                                       "received_at timestamp, payload string")
    c = {r["msg_seq"]: r["reason"] for r in FD.classify_messages(feed).select("msg_seq", "reason").collect()}
    assert [c[i] for i in range(len(PAYLOADS))] == EXPECTED_REASON
    lines = {r["msg_seq"]: r for r in FD.enriched_lines(feed).collect()}
    assert sorted(lines) == [0, 1, 2, 3, 15]
    for i in lines:
        sensor, rid, line = _expected_enrichment(PAYLOADS[i])
        assert lines[i]["sensor_number"] == sensor and 1 <= sensor <= 134
        assert lines[i]["reading_id"] == rid
        assert json.loads(lines[i]["line"]) == line
        assert lines[i]["folder"] == "2025/05/01/10"
    assert lines[1]["reading_id"].startswith("null-")
    assert lines[2]["reading_id"].startswith(" unit-2 -")


def test_same_payload_gives_same_ids(spark):
    p = PAYLOADS[0]
    feed = spark.createDataFrame([(1, "greenhouse-telemetry", "message", datetime(2025, 5, 1), p),
                                  (2, "greenhouse-telemetry", "message", datetime(2025, 5, 1, 0, 0, 5), p)],
                                 "msg_seq long, channel string, event_kind string, received_at timestamp, "
                                 "payload string")
    r = FD.enriched_lines(feed).collect()
    assert r[0]["sensor_number"] == r[1]["sensor_number"] and r[0]["reading_id"] == r[1]["reading_id"]
    suffix = int(r[0]["reading_id"].rsplit("-", 1)[1][len(str(r[0]["sensor_number"])):])
    assert 100 <= suffix <= 1098


def test_json_integer_accepts_only_integral_numbers(spark):
    df = spark.createDataFrame([('{"timestamp":1746058335}',), ('{"timestamp":"1746058335"}',),
                                ('{"timestamp":17.5}',), ('{"timestamp":17.0}',), ('{"x":1}',)], "p string")
    got = [r[0] for r in df.select(MS.json_integer(MS.parse_payload("p"), "$.timestamp")).collect()]
    assert got == [1746058335, None, None, 17, None]


def test_message_fields_of_nested_objects(spark):
    """Made-up messages: nested and dotted keys, arrays that are not entered, every type, and texts that are no object."""
    texts = ['{"a": {"b": {"c": null}, "B ": 1}, "a.b": {"c": "x"}, "l": [{"z": 1}], "t": true}', '{"OBJECT<": 1.5}', "{}", "[1]", "x", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select(
        "i", MS.message_fields(MS.parse_payload("t")).alias("f")).orderBy("i").collect()
    found = [None if r.f is None else sorted(map(tuple, r.f)) for r in rows]
    assert found == [[("a", "object"), ("a.B ", "number"), ("a.b", "object"), ("a.b.c", "null"), ("a.b.c", "string"), ("l", "array"), ("t", "boolean")],
                     [("OBJECT<", "number")], [], None, None, None]
