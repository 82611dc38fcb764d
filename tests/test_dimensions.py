"""Dimension maintenance on hand-built editions: insert-only loads, history versions, upserts."""

from datetime import date

from pyspark.sql import functions as F

from hothouse.operators import dimensions as DM
from hothouse.operators import star
from hothouse.schemas import CRM_CUSTOMERS, SENSOR_REPORT

E1, E2, E3 = date(2025, 4, 30), date(2025, 5, 15), date(2025, 6, 1)


def _line(sensor, name, customer, loc, edition, desc="Probe"):
    return (sensor, name, desc, "SK-1", customer, "Co", "City", "ST", loc, f"house-{loc}", 1.0, 2.0, edition)


# Made-up report editions: sensor 1 renamed and renamed back, sensor 2 listed twice in one edition,
# sensor 3 only in the middle edition, sensor 4 at two locations, sensor 5 first seen late.
LINES = [
    _line(1, "a", "c1", 10, E1), _line(1, "b", "c1", 10, E2), _line(1, "a", "c1", 10, E3),
    _line(2, "x", "c2", 20, E1), _line(2, "x", "c2", 20, E1), _line(2, "x", "c2", 20, E2),
    _line(3, "m", "c1", None, E2),
    _line(4, "p", "c1", 30, E1), _line(4, "p", "c1", 31, E1), _line(4, "p", "c1", 31, E3),
    _line(5, "n", None, 40, E3),
]


def test_history_merge_in_order_equals_one_pass(spark):
    report = spark.createDataFrame(LINES, SENSOR_REPORT)
    history = DM.empty_history(spark)
    for e in (E1, E2, E3):
        history = DM.merge_sensor_edition(history, report.where(F.col("report_date") == e), e)
        history = spark.createDataFrame(history.collect(), history.schema)  # stands for the written table
    merged = sorted(tuple(r) for r in history.collect())
    one_pass = sorted(tuple(r) for r in DM.sensor_history(report).collect())
    assert merged == one_pass
    v = {(r[0], r[1], r[3], r[4]): (r[5], r[6]) for r in merged}
    assert v[(1, "a", 10, E1)] == (E2, False) and v[(1, "b", 10, E2)] == (E3, False)
    assert v[(1, "a", 10, E3)] == (None, True)
    assert v[(2, "x", 20, E1)] == (None, True)          # listed again in E2, absent from E3: unchanged
    assert v[(3, "m", None, E2)] == (None, True)        # NULL location is a value of its own
    assert v[(4, "p", 30, E1)] == (E3, False) and v[(4, "p", 31, E1)] == (None, True)
    assert v[(5, "n", 40, E3)] == (None, True)


def test_insert_only_sensor_dimension_keeps_first_edition(spark):
    report = spark.createDataFrame(LINES, SENSOR_REPORT)
    dim = star.sensors_dimension(report, load_dates=[E1])
    got = sorted((r["sensor_number"], r["sensor_name"]) for r in dim.collect())
    # E1 lines for 1, 2 (twice), 4 (twice); then everything else for sensors absent after E1: 3 and 5
    assert got == [(1, "a"), (2, "x"), (2, "x"), (3, "m"), (4, "p"), (4, "p"), (5, "n")]


def test_locations_keep_spellings_and_drop_null_ids(spark):
    lines = [_line(1, "a", "c1", 10, E1), _line(2, "b", "c1", 10, E1), _line(3, "c", "c1", None, E1)]
    lines.append((4, "d", "Probe", "SK", "c1", "Co", "City", "ST", 10, "North House", 1.0, 2.0, E1))
    loc = star.locations_dimension(spark.createDataFrame(lines, SENSOR_REPORT)).collect()
    assert sorted((r["location_id"], r["description"]) for r in loc) == [(10, "North House"), (10, "house-10")]


def test_customer_upsert_quarantines_conflicts_and_is_idempotent(spark):
    # Made-up CRM snapshot: c2 has two files with different names.
    snap = spark.createDataFrame([("c1", "Alder", "Salem", "OR", "a/c1.json"), ("c2", "Birch", None, "id ", "b/c2.json"),
                                  ("c2", "BIRCH", "Boise", "ID", "b/c2-old.json")], CRM_CUSTOMERS)
    existing = spark.createDataFrame([("c1", "Old", "X", "Y"), ("c2", "Kept", "Boise", "ID")],
                                     "customer_id string, company string, city string, state string")
    dim, quarantine = DM.upsert_customers(existing, snap)
    assert sorted(tuple(r) for r in dim.collect()) == [("c1", "Alder", "Salem", "OR"), ("c2", "Kept", "Boise", "ID")]
    assert sorted(r["file_path"] for r in quarantine.collect()) == ["b/c2-old.json", "b/c2.json"]
    again, _ = DM.upsert_customers(spark.createDataFrame(dim.collect(), dim.schema), snap)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in dim.collect())
