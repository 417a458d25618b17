"""Decoders for raw device lines, level messages and JSON sensor messages.

All decoding is built-in column expressions; malformed input yields null or a dropped row and
never raises, whatever ANSI mode says. JSON payloads are parsed once into a variant so member
types (number, string, null, absent) can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import decode as D
from cadence.functions.text import strip_ws
from cadence.functions.times import instant_to_local, wallclock_event_time, zoned_event_time

LEVEL_TOPIC = "sound-level"
TRAFFIC_TOPIC = "traffic-sensors"
LOCAL_TZ = "Europe/Copenhagen"
KNOWN_SENSORS = ("SOUND", "DISTANCE")


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def distinct_messages(messages: DataFrame, redelivery_delay: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset): copies delivered twice collapse to one.

    On a stream the default keeps every identity in state, which is exact however late a copy
    comes. With ``redelivery_delay`` (for example "1 hour") an identity is forgotten that long after
    its first delivery, by the clock of this job: no message is ever dropped for being old, and
    a copy that comes later still passes and is left to ``stores.merge_first_arrival``.
    """
    identity = ["topic", "partition", "offset"]
    if redelivery_delay and messages.isStreaming:
        arrived = messages.withColumn("__arrived", F.current_timestamp()).withWatermark("__arrived", redelivery_delay)
        return arrived.dropDuplicatesWithinWatermark(identity).drop("__arrived")
    return messages.dropDuplicates(identity)


# ---------------------------------------------------------------- raw device lines

def emit_where(df: DataFrame, condition: Column, outputs: list[Column]) -> DataFrame:
    """Rows of ``outputs`` where ``condition`` holds, as a zero-or-one-row generator per input row.

    A plain ``filter`` after staged decoding projections would be pushed below them with every
    intermediate expression copied into the condition; emitting through a generator keeps each
    stage computed once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*outputs)))))


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Lines 'TYPE,INTEGER' as (sensor_type, value); noise, banners and bad numbers are dropped.

    The text before the first comma is the type, kept as written; the rest must be a signed
    32-bit integer once surrounding white space is removed.
    """
    cleaned = lines.withColumn("__line", strip_ws(D.utf8_dropping_invalid(F.col("raw"))))
    parsed = cleaned.select(
        "*", F.regexp_extract("__line", r"(?s)^([^,]*),", 1).alias("sensor_type"),
        D.strict_int(F.regexp_extract("__line", r"(?s)^[^,]*,(.*)\z", 1)).alias("value"))
    return parsed.filter(F.col("value").isNotNull()).drop("__line")


def publishable_lines(lines: DataFrame) -> DataFrame:
    """Valid UTF-8 lines stripped of surrounding white space, blank ones dropped, as ``payload``."""
    text = strip_ws(D.utf8_or_null(F.col("raw")))
    return (lines.select("device_id", "line_no", text.alias("payload"))
            .filter(F.col("payload").isNotNull() & (F.length("payload") > 0)))


def iso_local_text(ts: Column) -> Column:
    """Wall-clock time as 'yyyy-MM-ddTHH:mm:ss.ffffff', the fraction omitted when it is zero."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(full)


def json_readings(lines: DataFrame) -> DataFrame:
    """Parsed device lines stamped with ISO local read time and rendered as JSON payloads."""
    parsed = parse_sensor_lines(lines).withColumn("ts", iso_local_text(F.col("read_at")))
    payload = F.to_json(F.struct(F.col("sensor_type").alias("type"), F.col("value"), F.col("ts")))
    return parsed.select("device_id", "line_no", "sensor_type", "value", "ts", payload.alias("payload"))


# ---------------------------------------------------------------- level messages

def decode_volume_lenient(messages: DataFrame) -> DataFrame:
    """Level text as any finite number truncated toward zero to a 32-bit integer."""
    text = D.utf8_or_null(F.col("value"))
    return (topic_messages(messages, LEVEL_TOPIC)
            .select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
                    D.lenient_int(text).alias("volume"))
            .filter(F.col("volume").isNotNull()))


def decode_volume_strict(messages: DataFrame) -> DataFrame:
    """Level text accepted only as a signed digit run fitting 32 bits, stamped with arrival time."""
    text = D.utf8_or_null(F.col("value"))
    return (topic_messages(messages, LEVEL_TOPIC)
            .select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
                    D.strict_int(text).alias("volume"))
            .filter(F.col("volume").isNotNull()))


# ---------------------------------------------------------------- JSON sensor messages

def member_col(kind: str, name: str) -> str:
    """Column name for a per-member value; the case pattern keeps 'distance' and 'DISTANCE' apart."""
    case = "".join("1" if c.isupper() else "0" for c in name)
    return f"__{kind}_{name.lower()}_{case}"


def _m(kind: str, name: str) -> Column:
    return F.col(member_col(kind, name))


def with_payload(messages: DataFrame, topic: str = TRAFFIC_TOPIC,
                 members: tuple[str, ...] = ()) -> DataFrame:
    """Traffic messages with ``__is_obj`` (the payload is a UTF-8 JSON object) and member columns.

    The payload is parsed once into a struct of variant members, so absent members, JSON nulls
    and typed values stay distinguishable. For each name in ``members`` it adds (see
    ``member_col``): ``kind`` (the member's JSON type, null when absent), ``str`` (its text when it
    is a string), ``text`` (its value rendered as text), ``dbl`` (its value when it is a number)
    and ``num`` (a number, or a string holding a decimal number).
    """
    text = D.utf8_or_null(F.col("value"))
    m = topic_messages(messages, topic).withColumn("__payload", text)
    # Spark's JSON functions pass over text around the first value, so the payload must also fit into
    # a list before another element. A name that an object repeats counts with its last value.
    listed = F.from_json(F.concat(F.lit("["), F.col("__payload"), F.lit(",1]")), "array<string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    only_object = (F.size(listed) == 2) & F.col("__payload").rlike(r"^[ \t\r\n]*\{")
    m = m.withColumn("__is_obj", F.coalesce(only_object, F.lit(False)))
    if not members:
        return m.drop("__payload")
    positional = "struct<" + ", ".join(f"m{i}: variant" for i in range(len(members))) + ">"
    declared = "struct<" + ", ".join(f"`{n}`: variant" for n in members) + ">"
    # Casting to positional field names keeps members whose names differ only by case apart.
    parsed = F.from_json(F.col("__payload"), declared).cast(positional)
    m = m.withColumn("__members", F.when(F.col("__is_obj"), parsed)).drop("__payload")
    fields = [F.col("__members")[f"m{i}"] for i in range(len(members))]
    m = m.select("*", *[F.schema_of_variant(f).alias(member_col("kind", n)) for f, n in zip(fields, members)],
                 *[F.try_variant_get(f, "$", "string").alias(member_col("text", n)) for f, n in zip(fields, members)],
                 *[F.try_variant_get(f, "$", "double").alias(member_col("cast", n)) for f, n in zip(fields, members)])
    cols = []
    for n in members:
        kind, text = _m("kind", n), _m("text", n)
        is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        cols += [F.when(kind == "STRING", text).alias(member_col("str", n)),
                 F.when(is_number, _m("cast", n)).alias(member_col("dbl", n))]
    m = m.select("*", *cols).drop("__members")
    return m.select("*", *[F.coalesce(_m("dbl", n), D.number_or_null(_m("str", n))).alias(member_col("num", n))
                           for n in members])


def _device(key: Column) -> Column:
    return key.cast("string")


def decode_json_aliased(messages: DataFrame, sensors: tuple[str, ...] = KNOWN_SENSORS) -> DataFrame:
    """Type from 'type' (non-empty string) or else 'sensor'; known types with a numeric value."""
    m = with_payload(messages, members=("type", "sensor", "value", "ts"))
    type_text = _m("str", "type")
    sensor_type = F.when(F.length(type_text) > 0, type_text).otherwise(_m("str", "sensor"))
    staged = m.select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
                      _device(F.col("key")).alias("device_id"), sensor_type.alias("sensor_type"),
                      _m("dbl", "value").alias("value"), _m("text", "ts").alias("ts"))
    keep = F.col("sensor_type").isin(*sensors) & F.col("value").isNotNull()
    return emit_where(staged, keep, [F.col(c) for c in staged.columns])


def _alias_value(first: str, second: str) -> tuple[Column, Column]:
    """(value, ok) of member ``first`` or else ``second``; present but non-numeric is not ok."""
    has_first, has_second = _m("kind", first).isNotNull(), _m("kind", second).isNotNull()
    v1, v2 = _m("num", first), _m("num", second)
    value = F.when(has_first, v1).when(has_second, v2)
    ok = F.when(has_first, v1.isNotNull()).when(has_second, v2.isNotNull()).otherwise(F.lit(True))
    return value, ok


WIDE_MEMBERS = ("type", "value", "sound_level", "SOUND", "distance", "DISTANCE", "ts")


def decode_json_wide(messages: DataFrame) -> DataFrame:
    """Optional sound and distance updates: upper-cased 'type', or the wide aliases for other types.

    'value' defaults to 0 when absent; a null or non-numeric one drops the row. For other types,
    'sound_level' (else 'SOUND') and 'distance' (else 'DISTANCE') give the updates; both absent
    means no update. A 'type' that is not a string drops the row.
    """
    m = with_payload(messages, members=WIDE_MEMBERS)
    t = F.when(_m("kind", "type").isNotNull(), F.upper(_m("str", "type"))).otherwise(F.lit(""))
    v = F.when(_m("kind", "value").isNotNull(), _m("num", "value")).otherwise(F.lit(0.0))
    sound_alias, sound_ok = _alias_value("sound_level", "SOUND")
    dist_alias, dist_ok = _alias_value("distance", "DISTANCE")
    staged = m.select("*", t.alias("__t"), v.alias("__v"), sound_alias.alias("__sa"), sound_ok.alias("__sok"),
                      dist_alias.alias("__da"), dist_ok.alias("__dok"))
    t, v = F.col("__t"), F.col("__v")
    known = t.isin(*KNOWN_SENSORS)
    keep = F.col("__is_obj") & t.isNotNull() & v.isNotNull() & (known | (F.col("__sok") & F.col("__dok")))
    return emit_where(staged, keep, [
        F.col("topic"), F.col("partition"), F.col("offset"), F.col("timestamp").alias("arrival_ts"),
        _device(F.col("key")).alias("device_id"), t.alias("sensor_type"),
        F.when(t == "SOUND", v).when(~known, F.col("__sa")).alias("sound_level"),
        F.when(t == "DISTANCE", v).when(~known, F.col("__da")).alias("distance"),
        _m("kind", "ts").alias("__ts_kind"), _m("str", "ts").alias("__ts_text")])


def event_time_wallclock(messages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Event time keeping the written wall clock of 'ts'; arrival time in ``tz`` as fallback."""
    m = with_payload(messages, members=("ts",)).filter(F.col("__is_obj"))
    fallback = instant_to_local(F.col("timestamp"), tz)
    return m.select("partition", "offset", wallclock_event_time(_m("str", "ts"), fallback).alias("event_ts"),
                    "topic", "key", "timestamp")


def zoned_time_of(kind_ts: Column, str_ts: Column, arrival: Column, tz: str = LOCAL_TZ) -> Column:
    """Zoned event time of a payload: its 'ts' honouring any offset, or arrival when absent.

    Null when 'ts' is present but unreadable (not a date-time string), which drops the message.
    """
    return F.when(kind_ts.isNotNull(), zoned_event_time(str_ts, tz)).otherwise(instant_to_local(arrival, tz))


def event_time_zoned(messages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Event time honouring any offset, in ``tz``; unreadable 'ts' drops the row, absent uses arrival."""
    m = with_payload(messages, members=("ts",)).filter(F.col("__is_obj"))
    staged = m.select("partition", "offset", zoned_time_of(_m("kind", "ts"), _m("str", "ts"), F.col("timestamp"), tz)
                      .alias("event_ts"), "topic", "key", "timestamp")
    return emit_where(staged, F.col("event_ts").isNotNull(), [F.col(c) for c in staged.columns])


# ---------------------------------------------------------------- ingest rows

def _origin(tz: str) -> list[Column]:
    """When a message with its 'ts' member happened and arrived, and where it came from."""
    received = F.date_format(instant_to_local(F.col("timestamp"), tz), "yyyy-MM-dd HH:mm:ss").cast("timestamp_ntz")
    return [wallclock_event_time(_m("str", "ts"), received).alias("event_ts"),
            F.coalesce(_device(F.col("key")), F.lit("unknown")).alias("device_id"),
            F.col("topic"), F.col("partition"), F.col("offset").alias("kafka_offset"), received.alias("received_at")]


def traffic_store_rows(messages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Rows of the readings store from traffic messages with a string 'type' and a numeric 'value'.

    'value' may be a JSON number or a string holding a decimal number. Event time follows the
    wall-clock rule with arrival second as fallback; received_at is the arrival second in ``tz``.
    """
    m = with_payload(messages, members=("type", "value", "ts")).filter(F.col("__is_obj"))
    staged = m.select(_m("str", "type").alias("sensor_type"), _m("num", "value").alias("value"), *_origin(tz))
    keep = F.col("sensor_type").isNotNull() & F.col("value").isNotNull()
    return emit_where(staged, keep, [F.col(c) for c in staged.columns])


def recovered_rows(messages: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Rows of the readings store from traffic messages that ``traffic_store_rows`` has no row for.

    These name the type in 'sensor', or carry both channels side by side: 'sound_level' (else 'SOUND') and
    'distance' (else 'DISTANCE'). A channel that is present but not numeric drops its message.
    """
    m = with_payload(messages, members=("sensor", *WIDE_MEMBERS)).filter(F.col("__is_obj"))
    value = _m("num", "value")
    sound, sound_ok = _alias_value("sound_level", "SOUND")
    distance, distance_ok = _alias_value("distance", "DISTANCE")

    def reading(sensor: Column, value: Column) -> Column:
        return F.struct(sensor.alias("sensor_type"), value.alias("value"))

    channels = F.filter(F.array(reading(F.lit("SOUND"), sound), reading(F.lit("DISTANCE"), distance)),
                        lambda r: r["value"].isNotNull())
    named = _m("str", "sensor").isin(*KNOWN_SENSORS) & value.isNotNull()
    readings = (F.when(_m("str", "type").isNotNull() & value.isNotNull(), F.lit(None))
                .when(named, F.array(reading(_m("str", "sensor"), value))).when(sound_ok & distance_ok, channels))
    staged = m.select(readings.alias("readings"), *_origin(tz))
    return staged.select(F.inline("readings"), *staged.columns[1:])


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages of both sensor topics that give no row in their store, each once and as they were sent.

    These are level messages without a readable number, and traffic messages that are no JSON object
    with a string 'type' and a numeric 'value'.
    """
    sent = ["key", "value", "topic", "partition", "offset", "timestamp"]
    level = (topic_messages(messages, LEVEL_TOPIC)
             .withColumn("__stored", D.lenient_int(D.utf8_or_null(F.col("value"))).isNotNull()))
    traffic = (with_payload(messages, members=("type", "value"))
               .withColumn("__stored", _m("str", "type").isNotNull() & _m("num", "value").isNotNull()))
    both = [emit_where(m, ~F.col("__stored"), [F.col(c) for c in sent]) for m in (level, traffic)]
    return distinct_messages(both[0].union(both[1]))


def echo_to_distance(echoes: DataFrame, max_cm: int = 4000, keep: tuple[str, ...] = ()) -> DataFrame:
    """Echo time to whole centimetres: floor(us * 17 / 1000); no echo or out of range is an error.

    ``keep`` names extra input columns to carry along (for example the measurement time).
    """
    d = F.col("duration_us")
    scaled = F.try_multiply(d, F.lit(17))  # null, and so an error, for times beyond all measuring
    cm = (scaled - F.pmod(scaled, F.lit(1000))) / 1000
    error = scaled.isNull() | (d == 0) | (cm <= 0) | (cm > max_cm)
    return echoes.select("device_id", "seq", *keep, F.when(~error, cm.cast("int")).alias("distance_cm"),
                         F.coalesce(error, F.lit(True)).alias("is_error"))
