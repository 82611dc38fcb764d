"""Reports without reference SQL checked against straightforward Python over the same rows."""

import hashlib
import json

import duckdb

from hothouse.plans import stream_reports, star_reports


def _strict_json(p):
    def reject(x):
        raise ValueError(x)
    try:
        return json.loads(p, parse_constant=reject)
    except (ValueError, TypeError):
        return None


def _expected_lines(root):
    rows = duckdb.sql(f"SELECT msg_seq, payload, received_at FROM '{root}/feed_messages.parquet' "
                      "WHERE channel = 'greenhouse-telemetry' AND event_kind = 'message'").fetchall()
    out = {}
    for seq, p, at in rows:
        obj = _strict_json(p)
        if not isinstance(obj, dict) or "sensor_uuid" not in obj:
            continue
        h = hashlib.md5(p.encode("utf-8")).hexdigest()
        sensor = 1 + int(h[:8], 16) % 134
        uuid = json.dumps(obj["sensor_uuid"], ensure_ascii=False, separators=(",", ":")).replace('"', "")
        rid = f"{uuid}-{sensor}{100 + int(h[8:16], 16) % 999}"
        line = {k: v for k, v in obj.items() if k not in ("sensor_uuid", "radiation_level", "sensor_number",
                                                           "reading_id")}
        line.update(sensor_number=sensor, reading_id=rid)
        out[seq] = (at.astimezone(tz=None).strftime("%Y/%m/%d/%H") if at.tzinfo else at.strftime("%Y/%m/%d/%H"),
                    sensor, rid, line)
    return out


def test_enriched_hourly_lines_match_python(spark, sf001):
    want = _expected_lines(sf001)
    got = {r["msg_seq"]: r for r in stream_reports.enrich_feed_to_hourly_files(spark, sf001).collect()}
    assert set(got) == set(want)
    for seq, (folder, sensor, rid, line) in want.items():
        g = got[seq]
        assert (g["folder"], g["sensor_number"], g["reading_id"]) == (folder, sensor, rid)
        assert json.loads(g["line"]) == line


def test_bus_records_match_python(spark, sf001):
    want = _expected_lines(sf001)
    got = {r["msg_seq"]: r for r in stream_reports.publish_enriched_to_bus(spark, sf001).collect()}
    assert set(got) == set(want)
    for seq, (_, sensor, _, line) in want.items():
        assert got[seq]["key"] == str(sensor)
        assert json.loads(bytes(got[seq]["value"]).decode("utf-8")) == line


def _cut(s, n=256):
    if s is None:
        return None
    b = s.encode("utf-8")
    return s if len(b) <= n else b[:n].decode("utf-8", errors="ignore")


def test_customers_dimension_matches_python(spark, sf001):
    rows = duckdb.sql(f"SELECT customer_id, company, city, state FROM '{sf001}/crm_customers.parquet'").fetchall()
    want = sorted(tuple(_cut(v) for v in r) for r in rows)
    got = sorted(tuple(r) for r in star_reports.customers_dimension(spark, sf001).collect())
    assert got == want
