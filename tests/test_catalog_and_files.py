"""Warehouse catalog tables, clustered appends and the raw file readers."""

import json
import os
import shutil
import tempfile
from datetime import date

import pytest
from hothouse.sources.files import load_customers_json, load_sensors_csv, scan_json_inferred
from hothouse.sources.streams import load_readings_json


@pytest.fixture()
def work():
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def test_sensor_csv_with_quotes_and_commas(spark, work):
    # A made-up sales report: a description with a comma and doubled quotes, an empty location.
    text = ("sensor_number,sensor_name,description,sku,customer_id,company,city,state,location_id,"
            "location_description,latitude,longitude\n"
            '1,north-1,"Probe, 6"" stake",SK-1,c1,Alder Farms,Salem,OR,10,North house,44.94,-123.03\n'
            "2,north-2,Probe,SK-1,c1,Alder Farms,Salem,OR,,North house,44.94,-123.03\n")
    with open(f"{work}/report.csv", "w") as f:
        f.write(text)
    rows = load_sensors_csv(spark, f"{work}/report.csv").orderBy("sensor_number").collect()
    assert rows[0]["description"] == 'Probe, 6" stake' and rows[0]["longitude"] == -123.03
    assert rows[1]["location_id"] is None
    with open(f"{work}/bad.csv", "w") as f:
        f.write(text.splitlines()[0] + "\nx,north-1,a,b,c,d,e,f,1,g,1.0,2.0\n")
    with pytest.raises(Exception):
        load_sensors_csv(spark, f"{work}/bad.csv").collect()


def test_customer_files_in_letter_folders(spark, work):
    # Made-up CRM files, one object per file, foldered by the company's first letter.
    os.makedirs(f"{work}/customer_data/a")
    os.makedirs(f"{work}/customer_data/b")
    with open(f"{work}/customer_data/a/c1.json", "w") as f:
        json.dump({"customer_id": "c1", "company": "Alder Farms", "city": "Salem", "state": "OR"}, f, indent=2)
    with open(f"{work}/customer_data/b/c2.json", "w") as f:
        json.dump({"customer_id": "c2", "company": "€" * 100, "city": None, "state": "id", "extra": 1}, f)
    rows = {r["customer_id"]: r for r in load_customers_json(spark, f"{work}/customer_data").collect()}
    assert rows["c1"]["company"] == "Alder Farms" and rows["c1"]["file_path"].endswith("a/c1.json")
    assert rows["c2"]["company"] == "€" * 85 and rows["c2"]["city"] is None


def test_reading_files_keep_measure_text(spark, work):
    # Made-up landed reading lines: quoted and unquoted numbers, a missing key, an extra key.
    folder = f"{work}/landed/2020/03/08/00"
    os.makedirs(folder)
    lines = ['{"reading_id":"r1","sensor_number":1,"timestamp":1583625599,"ambient_temperature":"20.00",'
             '"humidity":"80.0000","photosensor":"800.00"}',
             '{"reading_id":"r4","sensor_number":2,"timestamp":1583625600,"ambient_temperature":18.5,'
             '"photosensor":"700.00","battery":91}']
    with open(f"{folder}/probe-feed-1-2020-03-08-00-05-00-abc.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r["reading_id"]: r for r in load_readings_json(spark, f"{work}/landed").collect()}
    assert rows["r1"]["ambient_temperature"] == "20.00" and rows["r4"]["ambient_temperature"] == "18.5"
    assert rows["r4"]["humidity"] is None
    assert rows["r1"]["file_path"] == "2020/03/08/00/probe-feed-1-2020-03-08-00-05-00-abc.json"
    assert rows["r1"]["written_at"].strftime("%Y-%m-%d %H:%M:%S") == "2020-03-08 00:05:00"
    inferred = scan_json_inferred(spark, f"{work}/landed/*/*/*/*/*.json")
    assert "battery" in inferred.columns and inferred.count() == 2
