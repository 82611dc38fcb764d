"""Schemas of the raw inputs and of the star schema's tables."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# One row per line of a landed JSON-lines reading file, plus the file it came from.
LANDED_READINGS = _s(
    ("reading_id", StringType()), ("sensor_number", LongType()), ("timestamp", LongType()),
    ("ambient_temperature", StringType()), ("humidity", StringType()),
    ("photosensor", StringType()), ("file_path", StringType()), ("written_at", TimestampType()),
)

# The keys of a landed reading line; measures stay text until they are parsed.
READING_LINE = _s(
    ("reading_id", StringType()), ("sensor_number", LongType()), ("timestamp", LongType()),
    ("ambient_temperature", StringType()), ("humidity", StringType()), ("photosensor", StringType()),
)

# One row per event delivered by the message feed.
FEED_MESSAGES = _s(
    ("msg_seq", LongType()), ("channel", StringType()), ("event_kind", StringType()),
    ("received_at", TimestampType()), ("payload", StringType()),
)

# One row per line of the sensor sales report (all editions).
SENSOR_REPORT = _s(
    ("sensor_number", LongType()), ("sensor_name", StringType()), ("description", StringType()),
    ("sku", StringType()), ("customer_id", StringType()), ("company", StringType()),
    ("city", StringType()), ("state", StringType()), ("location_id", LongType()),
    ("location_description", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("report_date", DateType()),
)

# The sales report's CSV columns, read by position (no report_date in the file).
SENSOR_REPORT_CSV = StructType(SENSOR_REPORT.fields[:-1])

# One row per CRM customer file.
CRM_CUSTOMERS = _s(
    ("customer_id", StringType()), ("company", StringType()), ("city", StringType()),
    ("state", StringType()), ("file_path", StringType()),
)

CUSTOMER_FILE = StructType(CRM_CUSTOMERS.fields[:-1])

INPUT_SCHEMAS = {
    "landed_readings": LANDED_READINGS,
    "feed_messages": FEED_MESSAGES,
    "sensor_report": SENSOR_REPORT,
    "crm_customers": CRM_CUSTOMERS,
}

# Star schema.
STAGING_EVENTS = _s(
    ("ambient_temperature", DoubleType()), ("humidity", DoubleType()), ("photosensor", DoubleType()),
    ("timestamp", LongType()), ("sensor_number", LongType()), ("reading_id", StringType()),
)

SENSORREADINGS = _s(
    ("reading_id", StringType()), ("timestamp", TimestampNTZType()), ("sensor_number", LongType()),
    ("customer_id", StringType()), ("location_id", LongType()),
    ("ambient_temperature", DoubleType()), ("humidity", DoubleType()), ("light_level", DoubleType()),
)

SENSORS = _s(
    ("sensor_number", LongType()), ("sensor_name", StringType()), ("description", StringType()),
    ("customer_id", StringType()), ("sku", StringType()),
)

CUSTOMERS = _s(("customer_id", StringType()), ("company", StringType()),
               ("city", StringType()), ("state", StringType()))

TIME = _s(
    ("timestamp", TimestampNTZType()), ("month", IntegerType()), ("date", IntegerType()),
    ("year", IntegerType()), ("hour", IntegerType()), ("minute", IntegerType()),
    ("second", IntegerType()), ("weekday", IntegerType()),
)

LOCATIONS = _s(("location_id", LongType()), ("description", StringType()),
               ("latitude", DoubleType()), ("longitude", DoubleType()))

# Declared NOT NULL columns and primary key of each star table.
STAR_TABLES = {
    "sensorreadings": (SENSORREADINGS, ("reading_id", "timestamp", "sensor_number", "customer_id"), "reading_id"),
    "sensors": (SENSORS, ("sensor_number",), "sensor_number"),
    "customers": (CUSTOMERS, ("customer_id",), "customer_id"),
    "time": (TIME, ("timestamp", "month", "date", "year", "hour", "minute", "second", "weekday"), "timestamp"),
    "locations": (LOCATIONS, ("location_id",), "location_id"),
}

# Daily-average lake.
SENSOR_AVG = _s(
    ("sensor_number", LongType()), ("reading_date", DateType()), ("avg_temp", DoubleType()),
    ("avg_humidity", DoubleType()), ("avg_light_level", DoubleType()), ("sensor_no_part", LongType()),
)

BUS_RECORD = _s(("key", StringType()), ("value", BinaryType()))

CHECK_RESULT = _s(("check_name", StringType()), ("staged", LongType()),
                  ("loaded", LongType()), ("passed", BooleanType()))
