"""Live views over the sensor topics as Structured Streaming queries with bounded keyed state.

Each ``start_*`` function starts a query that keeps its view in the state of the stream, under
``checkpoint``; ``current_*`` functions read the view from there. So a view is as large as its
buffers, however many batches made it, and a restarted stream goes on from the same view.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cadence.functions.times import EPOCH_NTZ
from cadence.operators import decode as D
from cadence.session import ship_package
from cadence.streaming import buffers as B
from cadence.streaming.state import AGGREGATION, KEYED_FUNCTION, state_rows

# As JSON: the buffered messages of a key, and the rows that the key has in the view.
STATE_SCHEMA = "events string, view string"

INT_COLUMNS = {"arrival_us", "partition", "offset", "event_us", "volume"}


def _typed(events: pd.DataFrame) -> pd.DataFrame:
    return events.astype({c: ("int64" if c in INT_COLUMNS else "float64") for c in events.columns})


def _load(state: GroupState, columns: list[str]) -> pd.DataFrame:
    if not state.exists:
        return _typed(pd.DataFrame({c: pd.Series(dtype="float64") for c in columns}))
    return _typed(pd.DataFrame(json.loads(state.get[0]), columns=columns))


def _save(state: GroupState, events: pd.DataFrame, view: pd.DataFrame) -> None:
    buffered = events.astype(object).where(events.notna(), None).values.tolist()
    state.update((json.dumps(buffered), json.dumps(view.to_dict("records"))))


def _reduce_partitions(reduce, schema: str):
    """A mapInPandas function folding a partition's batches through ``reduce`` (bounded memory).

    Pandas functions record the shipped files when they are defined, so ``ship_package`` is
    called at the top of each builder below, before any of them is created.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for pdf in batches:
            kept = reduce(pdf if kept is None else pd.concat([kept, pdf], ignore_index=True))
        if kept is not None and len(kept):
            yield kept
    return run


def _start(updates: DataFrame, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (updates.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
            .queryName(name).trigger(**(trigger or {"processingTime": "1 second"})).start())


def _view(spark: SparkSession, checkpoint: str, columns: str) -> DataFrame:
    """The rows that ``_save`` kept, with their keys."""
    rows = F.from_json("value.groupState.view", f"array<struct<{columns}>>")
    return state_rows(spark, checkpoint, KEYED_FUNCTION).select("key.*", F.inline(rows))


def _arrival(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_us", F.unix_micros("arrival_ts"))


# ---------------------------------------------------------------- last n values per device and sensor

LAST_N_COLUMNS = ["arrival_us", "partition", "offset", "value"]
LAST_N_IN = "device_id string, sensor_type string, arrival_us long, partition int, offset long, value double"
LAST_N_VIEW = "recency int, arrival_us long, value double, latest double, mean_last_n double"


def last_n_updates(messages: DataFrame, n: int = 60) -> DataFrame:
    """The last ``n`` accepted values of each (device_id, sensor_type) that has new ones in a batch."""
    ship_package(messages.sparkSession)
    keys = ["device_id", "sensor_type"]
    decoded = _arrival(D.decode_json_aliased(messages)).select(*keys, *LAST_N_COLUMNS)
    partial = decoded.mapInPandas(_reduce_partitions(lambda p: B.latest_per_key(p, keys, n), LAST_N_IN), LAST_N_IN)

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events = _load(state, LAST_N_COLUMNS)
        for pdf in batches:
            events = B.latest(pd.concat([events, _typed(pdf[LAST_N_COLUMNS])], ignore_index=True), n)
        buf = events.iloc[::-1].reset_index(drop=True)
        view = pd.DataFrame({"recency": range(1, len(buf) + 1), "arrival_us": buf["arrival_us"].astype("int64"),
                             "value": buf["value"].astype(float)})
        view["latest"] = float(buf["value"].iloc[0]) if len(buf) else 0.0
        view["mean_last_n"] = float(buf["value"].astype(float).mean()) if len(buf) else 0.0
        _save(state, events, view)
        yield view.assign(device_id=key[0], sensor_type=key[1])

    return partial.groupBy(*keys).applyInPandasWithState(
        update, f"device_id string, sensor_type string, {LAST_N_VIEW}", STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_last_n(messages: DataFrame, checkpoint: str, n: int = 60, trigger: dict | None = None) -> StreamingQuery:
    return _start(last_n_updates(messages, n), checkpoint, trigger, "live_last_n")


def current_last_n(spark: SparkSession, checkpoint: str) -> DataFrame:
    return _view(spark, checkpoint, LAST_N_VIEW).select(
        "device_id", "sensor_type", "recency", F.timestamp_micros("arrival_us").alias("arrival_ts"), "value", "latest",
        "mean_last_n")


# ---------------------------------------------------------------- forward-filled points per device

FILL_COLUMNS = ["arrival_us", "partition", "offset", "event_us", "sound_level", "distance"]
FILL_IN = ("device_id string, arrival_us long, partition int, offset long, event_us long, "
           "sound_level double, distance double")
FILL_VIEW = "recency int, event_us long, sound_level double, distance double"
CHANNELS = ("sound_level", "distance")


def forward_fill_updates(messages: DataFrame, n: int = 60, tz: str = D.LOCAL_TZ) -> DataFrame:
    """The last ``n`` points, carrying the latest sound and distance, of each device with new ones in a batch."""
    ship_package(messages.sparkSession)
    wide = D.decode_json_wide(messages)
    event = D.zoned_time_of(F.col("__ts_kind"), F.col("__ts_text"), F.col("arrival_ts"), tz)
    staged = wide.withColumn("__event", event)
    kept = D.emit_where(staged, F.col("__event").isNotNull(),
                        [F.col(c) for c in ("device_id", "arrival_ts", "partition", "offset", "__event",
                                            "sound_level", "distance")])
    decoded = (_arrival(kept)
               .withColumn("event_us", F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col("__event")))
               .select("device_id", *FILL_COLUMNS))
    partial = decoded.mapInPandas(_reduce_partitions(
        lambda p: B.fill_events(p.reset_index(drop=True), n, CHANNELS, ["device_id"]), FILL_IN), FILL_IN)

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events = _load(state, FILL_COLUMNS)
        for pdf in batches:
            events = B.fill_events(pd.concat([events, _typed(pdf[FILL_COLUMNS])], ignore_index=True), n, CHANNELS)
        points = B.fill_points(events, n, CHANNELS).iloc[::-1]
        view = pd.DataFrame({"recency": range(1, len(points) + 1), "event_us": points["event_us"].astype("int64").values,
                             "sound_level": points["sound_level"].values, "distance": points["distance"].values})
        _save(state, events, view)
        yield view.assign(device_id=key[0])

    return partial.groupBy("device_id").applyInPandasWithState(
        update, f"device_id string, {FILL_VIEW}", STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start_forward_fill(messages: DataFrame, checkpoint: str, n: int = 60, trigger: dict | None = None) -> StreamingQuery:
    return _start(forward_fill_updates(messages, n), checkpoint, trigger, "live_forward_fill")


def current_forward_fill(spark: SparkSession, checkpoint: str) -> DataFrame:
    event = F.timestamp_add("MICROSECOND", F.col("event_us"), F.expr(EPOCH_NTZ))
    return _view(spark, checkpoint, FILL_VIEW).select("device_id", "recency", event.alias("event_ts"), "sound_level",
                                                      "distance")


# ---------------------------------------------------------------- running message count per device

def start_message_count(messages: DataFrame, checkpoint: str, trigger: dict | None = None,
                        redelivery_delay: str | None = None) -> StreamingQuery:
    """Running count of accepted, distinct messages per device.

    Distinctness is kept by streaming de-duplication on (topic, partition, offset), whose state is
    sharded by message identity across the cluster; ``redelivery_delay`` bounds that state when
    copies are known to arrive within it (see ``distinct_messages``).
    """
    accepted = D.distinct_messages(D.decode_json_aliased(messages), redelivery_delay)
    counts = accepted.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, checkpoint, trigger, "live_message_count")


def current_message_count(spark: SparkSession, checkpoint: str) -> DataFrame:
    state = state_rows(spark, checkpoint, AGGREGATION)
    return state.select(F.col("key").cast("struct<device_id: string>").alias("key"),
                        F.col("value").cast("struct<n: bigint>").alias("value")).select("key.*", "value.*")


# ---------------------------------------------------------------- breach summary over the last n levels

BREACH_COLUMNS = ["arrival_us", "partition", "offset", "volume"]
BREACH_IN = "__all int, arrival_us long, partition int, offset long, volume int"
BREACH_VIEW = "breaches long, duration_us long, percent double"


def breach_updates(messages: DataFrame, n: int = 500, threshold: float = 1000) -> DataFrame:
    """The breach summary over the last ``n`` strictly decoded level messages, anew for each batch.

    The buffer is one bounded group; each partition forwards at most ``n`` rows per micro-batch.
    """
    ship_package(messages.sparkSession)
    decoded = (_arrival(D.decode_volume_strict(messages))
               .select(F.lit(0).alias("__all"), *BREACH_COLUMNS))
    partial = decoded.mapInPandas(_reduce_partitions(lambda p: B.latest(p, n), BREACH_IN), BREACH_IN)

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events = _load(state, BREACH_COLUMNS)
        for pdf in batches:
            events = B.latest(pd.concat([events, _typed(pdf[BREACH_COLUMNS])], ignore_index=True), n)
        breaches, duration, percent = B.breach_stats(events["arrival_us"].astype("int64").values,
                                                     events["volume"].astype(float).values, threshold)
        view = pd.DataFrame({"breaches": [breaches], "duration_us": [duration], "percent": [percent]})
        _save(state, events, view)
        yield view

    return partial.groupBy("__all").applyInPandasWithState(update, BREACH_VIEW, STATE_SCHEMA, "update",
                                                            GroupStateTimeout.NoTimeout)


def start_breach_summary(messages: DataFrame, checkpoint: str, n: int = 500, threshold: float = 1000,
                         trigger: dict | None = None) -> StreamingQuery:
    return _start(breach_updates(messages, n, threshold), checkpoint, trigger, "live_breach_summary")


def current_breach_summary(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The newest summary; (0, 0, 0.0) before any message was accepted."""
    summary = _view(spark, checkpoint, BREACH_VIEW)
    return summary.agg(*[F.coalesce(F.max(c), F.lit(0)).cast(kind).alias(c) for c, kind in (
        ("breaches", "long"), ("duration_us", "long"), ("percent", "double"))])
