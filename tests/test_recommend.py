"""The recommender: better than the mean on later ratings, and recommendations equal to a search by hand."""

import collections

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cadence.operators import recommend as RC
from cadence.plans import ratings as P

CUT = 1_640_995_200


def test_later_ratings_are_predicted_better_than_by_the_mean(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    got = P.movie_recommender(spark, sf001, out).toPandas()
    rows = duckdb.sql(f"select userId, movieId, rating, timestamp from '{sf001}/ratings.parquet' where rating is not null and "
                      f"timestamp is not null and movieId in (select movieId from '{sf001}/movies.parquet')").fetchall()
    users, movies = ({r[i] for r in rows if r[3] < CUT} for i in (0, 1))
    later = collections.defaultdict(list)
    for u, m, value, at in rows:
        if at >= CUT and u in users and m in movies:
            later[u, m].append(value)
    want = {pair: np.mean(v) for pair, v in later.items()}
    assert {(r.userId, r.movieId): r.rating for r in got.itertuples()} == pytest.approx(want)
    error = spark.read.parquet(f"{out}/test_error").first()
    mean = np.mean([r[2] for r in rows if r[3] < CUT])
    assert error.n == len(got) and error.model_error == pytest.approx(np.sqrt(((got.rating - got.prediction) ** 2).mean()))
    assert error.constant_error == pytest.approx(np.sqrt(((got.rating - mean) ** 2).mean()))
    assert error.model_error < 0.9 * error.constant_error

    rated = collections.defaultdict(set)
    for u, m in duckdb.sql(f"select userId, movieId from '{sf001}/ratings.parquet'").fetchall():
        rated[u].add(m)
    listed = collections.defaultdict(list)
    for r in spark.read.parquet(f"{out}/recommendations").orderBy("userId", "rank").collect():
        listed[r.userId].append((r.rank, r.movieId, r.prediction))
    assert set(listed) == users
    for u, found in listed.items():
        assert [r for r, _, _ in found] == list(range(1, min(10, len(movies - rated[u])) + 1))
        assert not rated[u] & {m for _, m, _ in found}


def test_recommendations_equal_a_search_of_all_movies(spark):
    rng = np.random.default_rng(2)
    movies = [(i, float(rng.integers(4)) / 2, rng.integers(-2, 3, 2).astype(float).tolist()) for i in range(50)]
    users = [(u, 0.5, rng.integers(-2, 3, 2).astype(float).tolist()) for u in range(20)]
    rated = [(u, int(m)) for u in range(1, 20) for m in rng.choice(60, 45 if u == 3 else 8, replace=False)]
    tastes = RC.Tastes(3.0, spark.createDataFrame(movies, "movieId long, lift double, traits array<double>"),
                       spark.createDataFrame(users, "userId long, lift double, traits array<double>"))
    want = []
    for u, lift, taste in users:
        scores = sorted((-(3 + lift + good + np.dot(taste, traits)), m) for m, good, traits in movies if (u, m) not in rated)
        want += [(u, i + 1, m, -s) for i, (s, m) in enumerate(scores[:10])]
    for part in (1000, 7):  # movies at once, and in several parts
        got = RC.recommend(tastes, spark.createDataFrame(rated, "userId long, movieId long"), part=part)
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_few_movies_are_scored_for_a_user_and_none_is_missed(monkeypatch):
    rng = np.random.default_rng(3)
    n, k = 30_000, 10
    ids, lifts, traits = np.arange(n) * 2, rng.integers(-40, 40, n) / 32, rng.integers(-4, 5, (n, 4)) / 64
    tastes = rng.integers(-4, 5, (60, 4)) / 4
    seen = [rng.choice(n, 300, replace=False).tolist() if u else None for u in range(60)]
    users = pa.RecordBatch.from_pydict({"userId": range(60), "lift": [0.5] * 60, "traits": tastes.tolist(), "seen": seen},
                                       pa.schema({"userId": pa.int64(), "lift": pa.float64(), "traits": pa.list_(pa.float64()),
                                                  "seen": pa.list_(pa.int64())}))
    most = lifts + np.linalg.norm(tastes, axis=1).max() * np.linalg.norm(traits, axis=1)
    scored, partition = [], np.partition
    monkeypatch.setattr(RC.np, "partition", lambda a, *rest: scored.append(len(a)) or partition(a, *rest))
    got = RC._best_of_group(users, ids, lifts, traits, most, 3.0, k)
    want = []
    for u in range(60):
        values = 3.5 + lifts + traits @ tastes[u]
        values[np.isin(ids, seen[u] or [])] = -np.inf
        want += [(u, ids[j], values[j]) for j in np.lexsort((ids, -values))[:k]]
    assert got == want
    assert sum(scored) < 60 * n / 3
