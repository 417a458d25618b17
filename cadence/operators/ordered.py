"""Order-dependent operators on long series: threshold runs (gaps and islands) and forward fill.

A plain window partitioned by series key would put a whole series - or a third of the data when
one device or one time bucket is hot - into a single task. Instead rows are range-partitioned on
(key, order columns, tie-break) into balanced chunks, each chunk is processed with ordinary
windows, and the few facts that cross chunk edges (is the edge row above the threshold, which
values are carried, how many rows or runs came before) are stitched over a small per-chunk
summary, one row per (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.times import micros_between
from cadence.session import scratch_path

CHUNK = "__chunk"
ROW = "__row"
TIE = "__tie"


def _num_chunks(df: DataFrame, num_chunks: int | None) -> int:
    if num_chunks:
        return num_chunks
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions")  # Spark's own default where nothing is set
    if configured.isdigit():
        return int(configured)
    return df.sparkSession.sparkContext.defaultParallelism


def ordered_chunks(df: DataFrame, keys: list[str], order: list[str], num_chunks: int | None = None) -> DataFrame:
    """Range-partition rows by (keys, order, tie-break) and tag each row with its chunk number.

    The tie-break keeps equal rows (exact copies) splittable, so even a series made of one
    repeated row spreads over many chunks. Chunk numbers grow with the sort order. Within a
    chunk, ``__row`` numbers each key's rows in order from 1.

    The tagged rows are written to the shared scratch folder and read from there: the chunk number
    depends on the physical partitioning, so every later branch (rows, edge summary) must read the
    same assignment, and a lost executor must not recompute a different one. They are not an RDD
    checkpoint, as that needs a folder set on the Spark context, which a session cannot count on.
    """
    spark = df.sparkSession
    tagged = df.withColumn(TIE, F.monotonically_increasing_id())
    ranged = tagged.repartitionByRange(_num_chunks(df, num_chunks), *keys, *order, TIE)
    chunked = ranged.withColumn(CHUNK, F.spark_partition_id())
    path = scratch_path(spark, "ordered_chunks")
    chunked.write.parquet(path)
    chunked = spark.read.schema(chunked.schema).parquet(path)
    w = Window.partitionBy(CHUNK, *keys).orderBy(*order, TIE)
    return chunked.withColumn(ROW, F.row_number().over(w))


def _by_chunk(keys: list[str]):
    return (Window.partitionBy(*keys) if keys else Window).orderBy(CHUNK)


def _prior(keys: list[str]):
    return _by_chunk(keys).rowsBetween(Window.unboundedPreceding, -1)


# ---------------------------------------------------------------- threshold runs

def run_pieces(df: DataFrame, keys: list[str], order: list[str], above: Column, ts: str,
               num_chunks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Runs of consecutive ``above`` rows, cut at chunk edges, plus the per-chunk summary.

    Returns (pieces, summary). A piece is a run within one chunk with its first and last time,
    sample count and whether it starts at the chunk's first row. The summary has, per (key,
    chunk), the row count, first and last time and whether the last row is above.
    """
    # Only the columns the runs need are written.
    needed = list(dict.fromkeys([*keys, *order, ts]))
    narrow = df.select(*needed, F.coalesce(above, F.lit(False)).alias("__above"))
    rows = ordered_chunks(narrow, keys, order, num_chunks)
    w = Window.partitionBy(CHUNK, *keys).orderBy(ROW)
    prev = F.lag("__above").over(w)
    rows = rows.withColumn("__start", F.col("__above") & ~F.coalesce(prev, F.lit(False)))
    rows = rows.withColumn("__local_run", F.sum(F.col("__start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = (rows.filter("__above")
              .groupBy(*keys, CHUNK, "__local_run")
              .agg(F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
                   F.count(F.lit(1)).alias("samples")))
    summary = (rows.groupBy(*keys, CHUNK)
               .agg(F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                    F.min_by("__above", ROW).alias("first_above"), F.max_by("__above", ROW).alias("last_above"),
                    F.count_if("__start").alias("local_starts")))
    return pieces, summary


def threshold_runs(df: DataFrame, keys: list[str], order: list[str], above: Column, ts: str,
                   num_chunks: int | None = None) -> DataFrame:
    """One row per maximal run of consecutive ``above`` rows per key, numbered from 1 in order.

    Columns: keys, run_no, start_ts, end_ts, samples, duration_us.
    """
    pieces, summary = run_pieces(df, keys, order, above, ts, num_chunks)
    by_chunk = _by_chunk(keys)
    # A chunk whose first row is above continues the run of the key's previous chunk when that
    # chunk ended above; such a chunk starts one run fewer than its local count.
    summary = (summary
               .withColumn("cont", F.col("first_above") & F.coalesce(F.lag("last_above").over(by_chunk), F.lit(False)))
               .withColumn("real_starts", F.col("local_starts") - F.col("cont").cast("long"))
               .withColumn("prev_real", F.coalesce(F.sum("real_starts").over(_prior(keys)), F.lit(0)))
               .select(*keys, CHUNK, "cont", "prev_real"))
    run_no = F.col("prev_real") + F.col("__local_run") - F.col("cont").cast("long")
    runs = (pieces.join(summary, [*keys, CHUNK])
            .groupBy(*keys, run_no.cast("long").alias("run_no"))
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("samples").cast("long").alias("samples")))
    return runs.withColumn("duration_us", micros_between(F.col("start_ts"), F.col("end_ts")))


def breach_summary(df: DataFrame, keys: list[str], order: list[str], above: Column, ts: str,
                   num_chunks: int | None = None) -> DataFrame:
    """Per key: number of runs, their summed duration and that as a percent of the key's span.

    Only aggregates leave the chunks: run count and duration need no per-run rows across the
    cluster beyond the stitch of chunk edges.
    """
    runs = threshold_runs(df, keys, order, above, ts, num_chunks)
    per_key = runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("breaches"),
                                      F.sum("duration_us").alias("duration_us"))
    if not keys:
        return _global_summary(df, runs, ts)
    span = df.groupBy(*keys).agg(micros_between(F.min(ts), F.max(ts)).alias("span_us"))
    out = span.join(per_key, list(keys), "left")
    return out.select(*keys, F.coalesce("breaches", F.lit(0)).cast("long").alias("breaches"),
                      F.coalesce("duration_us", F.lit(0)).cast("long").alias("duration_us"),
                      _percent(F.coalesce("duration_us", F.lit(0)), F.col("span_us")).alias("percent"))


def _percent(duration: Column, span: Column) -> Column:
    return F.when(span > 0, duration * 100.0 / span).otherwise(F.lit(0.0))


def _global_summary(df: DataFrame, runs: DataFrame, ts: str) -> DataFrame:
    """One row over all rows; empty input gives (0, 0, 0.0)."""
    facts = (runs.select(F.lit(1).alias("__runs"), "duration_us", F.lit(None).cast(df.schema[ts].dataType).alias("__t"))
             .unionByName(df.select(F.lit(0).alias("__runs"), F.lit(0).cast("long").alias("duration_us"),
                                    F.col(ts).alias("__t"))))
    agg = facts.agg(F.sum("__runs").alias("breaches"), F.sum("duration_us").alias("duration_us"),
                    micros_between(F.min("__t"), F.max("__t")).alias("span_us"))
    return agg.select(F.coalesce("breaches", F.lit(0)).cast("long").alias("breaches"),
                      F.coalesce("duration_us", F.lit(0)).cast("long").alias("duration_us"),
                      _percent(F.coalesce("duration_us", F.lit(0)), F.coalesce("span_us", F.lit(0))).alias("percent"))


def hourly_noise(levels: DataFrame, order: list[str], threshold: float = 1000, ceiling: float = 1023,
                 num_chunks: int | None = None) -> DataFrame:
    """Per clock hour: how loud it was and how long the threshold was exceeded.

    ``levels`` has timestamp and volume. Columns: hour_start, samples, avg_volume, breaches (runs above ``threshold``
    that begin in the hour), breach_us (time of runs within the hour), breach_percent (of the hour) and ceiling (rows
    at ``ceiling`` or above, the most that the sensor can tell). A run that crosses a full hour is cut there, so sums
    over all hours equal those of ``breach_summary``. Hours without a row or a run are left out.
    """
    hour = F.expr("interval 1 hour")
    start = F.col("hour_start")
    runs = threshold_runs(levels, [], order, F.col("volume") > threshold, "timestamp", num_chunks)
    hours = F.sequence(_hour_of("start_ts"), _hour_of("end_ts"), hour)
    parts = (runs.withColumn("hour_start", F.explode(hours))
             .select("hour_start", (_hour_of("start_ts") == start).cast("long").alias("breaches"),
                     micros_between(F.greatest("start_ts", start), F.least(F.col("end_ts"), start + hour)).alias("breach_us")))
    time = parts.groupBy("hour_start").agg(F.sum("breaches").alias("breaches"), F.sum("breach_us").alias("breach_us"))
    rows = (levels.groupBy(_hour_of("timestamp").alias("hour_start"))
            .agg(F.count("*").alias("samples"), F.avg("volume").alias("avg_volume"),
                 F.count_if(F.col("volume") >= ceiling).alias("ceiling")))
    none = F.lit(0).cast("long")
    return (rows.join(time, "hour_start", "full")
            .select("hour_start", F.coalesce("samples", none).alias("samples"), "avg_volume",
                    F.coalesce("breaches", none).alias("breaches"), F.coalesce("breach_us", none).alias("breach_us"),
                    (F.coalesce("breach_us", none) / 36_000_000).alias("breach_percent"),
                    F.coalesce("ceiling", none).alias("ceiling")))


def _hour_of(column: str) -> Column:
    return F.date_trunc("hour", F.col(column)).cast("timestamp_ntz")


# ---------------------------------------------------------------- forward fill

def forward_fill(df: DataFrame, keys: list[str], order: list[str], channels: dict[str, Column],
                 initial: float = 0.0, num_chunks: int | None = None) -> DataFrame:
    """Carry the latest non-null value of each channel along each key's ordered rows.

    ``channels`` maps an output column to the value a row sets for it (null: no update). Adds the
    carried channels and ``arrival_no`` (1-based position within the key).
    """
    rows = ordered_chunks(df.select("*", *[c.alias(f"__set_{n}") for n, c in channels.items()]),
                          keys, order, num_chunks)
    running = Window.partitionBy(CHUNK, *keys).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
    for name in channels:
        rows = rows.withColumn(f"__local_{name}", F.last(f"__set_{name}", ignorenulls=True).over(running))
    summary = rows.groupBy(*keys, CHUNK).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.max_by(f"__set_{n}", F.when(F.col(f"__set_{n}").isNotNull(), F.col(ROW))).alias(f"__last_{n}")
          for n in channels])
    prior = _prior(keys)
    carry = summary.select(*keys, CHUNK, F.coalesce(F.sum("__rows").over(prior), F.lit(0)).alias("__before"),
                           *[F.last(f"__last_{n}", ignorenulls=True).over(prior).alias(f"__in_{n}")
                             for n in channels])
    out = rows.join(carry, [*keys, CHUNK])
    out = out.withColumn("arrival_no", (F.col("__before") + F.col(ROW)).cast("long"))
    for name in channels:
        out = out.withColumn(name, F.coalesce(f"__local_{name}", f"__in_{name}", F.lit(initial)).cast("double"))
    return out.drop(*[c for c in out.columns if c.startswith("__")])
