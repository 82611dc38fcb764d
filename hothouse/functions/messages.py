"""Column expressions for feed messages: validation, probe id, hashing and enrichment.

A feed message is accepted when its payload is strict JSON text holding an
object with the key ``sensor_uuid`` (a JSON null value counts as present).
Enrichment derives a sensor number and a reading id from the MD5 digest of the
payload's UTF-8 bytes, so a redelivered payload always gets the same values,
and rewrites the object without the probe-only keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hothouse.functions.measures import UNITS

SENSOR_CHANNEL = "greenhouse-telemetry"
MESSAGE_KIND = "message"
# Keys removed from an accepted payload before the new sensor_number and reading_id are added.
DROPPED_KEYS = ("sensor_uuid", "radiation_level", "sensor_number", "reading_id")
# Sensor numbers run 1..SENSOR_COUNT; reading id suffixes run 100..(100 + SUFFIX_MODULUS - 1).
SENSOR_COUNT = 134
SUFFIX_BASE = 100
SUFFIX_MODULUS = 999

REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"
REASON_NO_UUID = "no_sensor_uuid"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sensor_message(channel="channel", kind="event_kind") -> Column:
    return (_col(channel) == SENSOR_CHANNEL) & (_col(kind) == MESSAGE_KIND)


def parse_payload(payload) -> Column:
    """The payload as a VARIANT, NULL unless it is exactly one strict JSON value.

    The JSON parser stops after the first complete value and ignores what
    follows, so the text is parsed inside two arrays: ``[p]`` must hold exactly
    one element and ``[p,0]`` exactly two.  Trailing garbage (``{"a":1} x``)
    fails to parse, empty text gives no element, and text that closes the
    array early (``1],[2``) cannot give both sizes.
    """
    p = _col(payload)
    one = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))), "$", "array<variant>")
    two = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), p, F.lit(",0]"))), "$", "array<variant>")
    return F.when((F.size(one) == 1) & (F.size(two) == 2), F.element_at(one, 1))


def payload_object(parsed) -> Column:
    """The parsed payload as MAP<STRING, VARIANT> when it is a JSON object, else NULL."""
    return F.try_variant_get(_col(parsed), "$", "map<string,variant>")


def reject_reason(parsed, obj) -> Column:
    """'not_json', 'not_object', 'no_sensor_uuid', or NULL for an accepted payload."""
    return (F.when(_col(parsed).isNull(), F.lit(REASON_NOT_JSON))
            .when(_col(obj).isNull(), F.lit(REASON_NOT_OBJECT))
            .when(~F.map_contains_key(_col(obj), "sensor_uuid"), F.lit(REASON_NO_UUID)))


def probe_id(obj) -> Column:
    """sensor_uuid as compact JSON text with every double quote removed (JSON null gives 'null')."""
    return F.regexp_replace(F.to_json(F.element_at(_col(obj), F.lit("sensor_uuid"))), '"', "")


def payload_digest(payload) -> Column:
    """Lower-case hex MD5 of the payload's UTF-8 bytes."""
    return F.md5(F.encode(_col(payload), "UTF-8"))


def _hex_slice(digest, start: int) -> Column:
    return F.conv(F.substring(_col(digest), start, 8), 16, 10).cast("bigint")


def sensor_number_of(digest) -> Column:
    """1 + (hex digits 1-8 of the digest) mod SENSOR_COUNT."""
    return (F.lit(1) + F.pmod(_hex_slice(digest, 1), F.lit(SENSOR_COUNT))).cast("int")


def reading_id_of(probe, sensor_number, digest) -> Column:
    """<probe>-<sensor_number><100 + (hex digits 9-16) mod 999>."""
    suffix = F.lit(SUFFIX_BASE) + F.pmod(_hex_slice(digest, 9), F.lit(SUFFIX_MODULUS))
    return F.concat(_col(probe), F.lit("-"), _col(sensor_number).cast("string"), suffix.cast("string"))


def drop_message_fields(obj, keys=DROPPED_KEYS) -> Column:
    """The message object without ``keys``; every other key and value is kept."""
    return F.map_filter(_col(obj), lambda k, _: ~k.isin(*keys))


def enriched_line(obj, sensor_number, reading_id) -> Column:
    """The payload object minus the dropped keys, plus sensor_number and reading_id, as compact JSON."""
    kept = drop_message_fields(obj)
    added = F.create_map(F.lit("sensor_number"), _col(sensor_number).cast("variant"),
                         F.lit("reading_id"), _col(reading_id).cast("variant"))
    return F.to_json(F.map_concat(kept, added))


NUMBER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def json_type(value) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    kind = F.schema_of_variant(_col(value))
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))


def message_fields(parsed) -> Column:
    """Array of (field, json_type) of a message object, fields of objects inside it included; NULL if it is no object.

    There are at most as many levels as objects, so one step for each object
    that the message's type names reaches all of them.
    """
    shape = "array<struct<field:string, value:variant, level:int>>"

    def entries(value: Column, level: Column, prefix: Column) -> Column:
        return F.transform(F.map_entries(payload_object(value)), lambda e: F.struct(
            F.concat(prefix, e["key"]).alias("field"), e["value"].alias("value"), level.cast("int").alias("level")))

    def deeper(found: Column, level: Column) -> Column:
        objects = F.filter(found, lambda f: (f["level"] == level) & (json_type(f["value"]) == "object"))
        below = F.flatten(F.transform(objects, lambda f: entries(f["value"], level + 1, F.concat(f["field"], F.lit(".")))))
        return F.concat(found, below).cast(shape)

    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), F.regexp_count(F.schema_of_variant(_col(parsed)), F.lit("OBJECT<"))))
    every = F.reduce(steps, entries(_col(parsed), F.lit(1), F.lit("")).cast(shape), deeper)
    return F.array_distinct(F.transform(every, lambda f: F.struct(f["field"].alias("field"), json_type(f["value"]).alias("json_type"))))


def json_measure(parsed, path: str) -> Column:
    """The text of a JSON string, or a JSON number as a plain decimal numeral; NULL for anything else."""
    kind = F.schema_of_variant(F.try_variant_get(_col(parsed), path, "variant"))
    number = F.coalesce(*[F.try_variant_get(_col(parsed), path, t).cast("string") for t in (UNITS, "decimal(38,0)")])
    return (F.when(kind.rlike(NUMBER_KINDS), number)
            .when(kind == "STRING", F.try_variant_get(_col(parsed), path, "string")))


def json_integer(parsed, path: str) -> Column:
    """An integer-valued JSON number at ``path`` as BIGINT; NULL for strings, fractions and others."""
    v = F.try_variant_get(_col(parsed), path, "variant")
    kind = F.schema_of_variant(v)
    numeric = kind.rlike(NUMBER_KINDS)
    dec = F.try_variant_get(_col(parsed), path, "decimal(38,6)")
    return F.when(numeric & (dec == F.floor(dec)), dec.cast("bigint"))
