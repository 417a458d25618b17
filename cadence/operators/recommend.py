"""Learning what users like from their ratings, and recommending movies that they have not rated.

A rating is taken as the overall mean, plus how much better the movie is rated than others, plus how
much higher the user rates than others, plus how the movie's traits suit the user's taste. Traits and
tastes come from a factorisation of what the first three leave over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import ship_package

SCORES = 1 << 22  # held at a time in a task
USERS, FIRST = 1024, 2048  # users looked at together, and how many movies are scored for them at first


@dataclass
class Tastes:
    """The overall mean, and for each movie and user the lift over it and the traits (an array of numbers)."""

    mean: float
    movies: DataFrame
    users: DataFrame


def usable(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of known movies with a finite value and a time."""
    value = F.col("rating")
    known = movies.select("movieId").distinct()
    return (ratings.filter(F.col("timestamp").isNotNull() & value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
            .join(known, "movieId", "left_semi"))


def learn(ratings: DataFrame, path: str, rank: int = 8, shrink: float = 5, penalty: float = 0.2) -> Tastes:
    """Learn from ``ratings`` (userId, movieId, rating), of which there must be one; tables are written to ``path``.

    ``shrink`` is how many average ratings each movie and user is given on top of its own, so a few ratings
    do not make a favourite. Ids must fit 32 bits.
    """
    spark = ratings.sparkSession
    pairs = ratings.groupBy("userId", "movieId").agg(F.avg("rating").alias("rating"), F.count("*").alias("n"))
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    total = pairs.agg(F.sum(F.col("rating") * F.col("n")), F.sum("n")).first()
    mean = total[0] / total[1]

    def lifts(rows: DataFrame, key: str, left: str) -> DataFrame:
        return rows.groupBy(key).agg((F.sum(F.expr(f"({left}) * n")) / (F.sum("n") + shrink)).alias("lift"))

    movies = lifts(pairs, "movieId", f"rating - {mean!r}")
    above = pairs.join(movies.withColumnRenamed("lift", "movie_lift"), "movieId").withColumn("left", F.expr(f"rating - {mean!r} - movie_lift"))
    users = lifts(above, "userId", "left")
    rest = above.join(users, "userId").select("userId", "movieId", (F.col("left") - F.col("lift")).alias("rest"))
    als = ALS(rank=rank, maxIter=8, regParam=penalty, userCol="userId", itemCol="movieId", ratingCol="rest", seed=1)
    model = als.fit(rest)
    tables = {}
    for name, lift, traits, key in (("movies", movies, model.itemFactors, "movieId"), ("users", users, model.userFactors, "userId")):
        traits = traits.select(F.col("id").cast("long").alias(key), F.col("features").cast("array<double>").alias("traits"))
        lift.join(traits, key).write.parquet(f"{path}/{name}")
        tables[name] = spark.read.parquet(f"{path}/{name}")
    return Tastes(mean, tables["movies"], tables["users"])


def predict(pairs: DataFrame, tastes: Tastes) -> DataFrame:
    """``pairs`` (userId, movieId and more) whose user and movie are both known, with their ``prediction``."""
    movies = tastes.movies.select("movieId", F.col("lift").alias("__m"), F.col("traits").alias("__mt"))
    users = tastes.users.select("userId", F.col("lift").alias("__u"), F.col("traits").alias("__ut"))
    suits = F.aggregate(F.zip_with("__mt", "__ut", lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)
    return (pairs.join(movies, "movieId").join(users, "userId")
            .select(*pairs.columns, (F.lit(tastes.mean) + F.col("__m") + F.col("__u") + suits).alias("prediction")))


def test_error(predicted: DataFrame, mean: float) -> DataFrame:
    """One row: how many predictions, their root mean square error, and that of always guessing ``mean``."""
    error = F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))
    return predicted.agg(F.count("*").alias("n"), error.alias("model_error"),
                         F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("constant_error"))


def recommend(tastes: Tastes, rated: DataFrame, k: int = 10, part: int = 1_000_000) -> DataFrame:
    """Per known user the ``k`` movies with the highest predictions among those not in ``rated``: userId, rank,
    movieId, prediction.

    Every movie counts for every user, but those that cannot be among a user's best are not scored. Movies are sent
    to the tasks in parts of at most ``part``, some 70 MB. Of equal predictions the smaller movieId comes first.
    """
    ship_package(tastes.users.sparkSession)
    seen = rated.groupBy("userId").agg(F.collect_set("movieId").alias("seen"))
    users = tastes.users.join(seen, "userId", "left")
    parts = -(-tastes.movies.count() // part)
    of_part = F.pmod(F.xxhash64("movieId"), F.lit(max(1, parts)))
    best = None
    for number in range(max(1, parts)):
        table = tastes.movies.filter(of_part == number).toArrow().sort_by("movieId")
        found = _best_of_part(users, table, tastes.mean, k)
        best = found if best is None else best.union(found)
    order = Window.partitionBy("userId").orderBy(F.desc("prediction"), "movieId")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("userId", "rank", "movieId", "prediction"))


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    traits = table.column("traits")
    traits = traits.combine_chunks() if isinstance(traits, pa.ChunkedArray) else traits
    return traits.flatten().to_numpy(zero_copy_only=False).reshape(len(traits), -1)


def _best_of_part(users: DataFrame, movies: pa.Table, mean: float, k: int) -> DataFrame:
    ids, lifts = movies.column("movieId").to_numpy(), movies.column("lift").to_numpy()
    shared = users.sparkSession.sparkContext.broadcast((ids, lifts, _matrix(movies) if len(ids) else None))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lifts, traits = shared.value
        if not len(ids):
            return
        lengths = np.linalg.norm(traits, axis=1)
        for whole in batches:
            reach = np.linalg.norm(_matrix(whole), axis=1)
            alike = np.argsort(reach, kind="stable")  # so that one bound fits all users of a group
            for start in range(0, whole.num_rows, USERS):
                group = alike[start:start + USERS]
                batch = whole.take(pa.array(group))
                # No user of the group rates a movie higher above their own level than this.
                most = lifts + reach[group[-1]] * lengths
                rows = _best_of_group(batch, ids, lifts, traits, most, mean, k)
                columns = list(zip(*rows)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                                  pa.array(columns[2], pa.float64())], ["userId", "movieId", "prediction"])

    return users.mapInArrow(best, "userId long, movieId long, prediction double")


def _best_of_group(users: pa.RecordBatch, ids: np.ndarray, lifts: np.ndarray, traits: np.ndarray, most: np.ndarray,
                   mean: float, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` best unseen movies of each user as (userId, movieId, prediction), in no order of users.

    Movies are taken by what they can reach at ``most``. A user is done once the rest cannot reach the last of their
    ``k`` best, so few movies are scored for most users and none is missed.
    """
    order = np.argsort(-most, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    names, tastes, levels = users.column("userId").to_pylist(), _matrix(users), mean + users.column("lift").to_numpy()
    seen = []
    for known in users.column("seen"):
        known = known.values.to_numpy(zero_copy_only=False) if known.is_valid else ids[:0]
        at = np.minimum(np.searchsorted(ids, known), len(ids) - 1)
        seen.append(np.sort(place[at[ids[at] == known]]))
    held = [(order[:0], lifts[:0])] * len(names)
    left, start = np.arange(len(names)), 0
    while len(left) and start < len(ids):
        stop = start + max(1, SCORES // len(left)) if start else FIRST
        part = order[start:stop]
        scores = tastes[left] @ traits[part].T + lifts[part] + levels[left, None]
        rest = most[order[stop]] if stop < len(ids) else -np.inf
        unsure = []
        for of_user, i in zip(scores, left):
            of_user[seen[i][slice(*np.searchsorted(seen[i], (start, stop)))] - start] = -np.inf
            least = np.partition(of_user, -k)[-k] if len(part) > k else -np.inf
            near = np.flatnonzero((of_user >= least) & (of_user > -np.inf))
            movies, values = np.append(held[i][0], part[near]), np.append(held[i][1], of_user[near])
            first = np.lexsort((movies, -values))[:k]
            held[i] = movies[first], values[first]
            limit = levels[i] + rest
            if len(first) < k or values[first[-1]] <= limit + 1e-9 * (1 + abs(limit)):  # rounding must not hide a movie
                unsure.append(i)
        left, start = np.array(unsure, np.int64), stop
    return [(name, ids[j], value) for name, found in zip(names, held) for j, value in zip(*found)]
