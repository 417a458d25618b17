"""Rating catalogue operators: small hand-built cases and agreement with DuckDB at sf0.01."""

import re

import pytest

from cadence.operators import ratings as R
from cadence.plans import ratings as P


@pytest.fixture(scope="module")
def small(spark):
    movies = spark.createDataFrame(
        [(1, "Alpha (1995)", "Comedy|Drama"), (2, "Beta, The (2000)", "Drama"),
         (3, "Gamma (2010)", "(no genres listed)"), (4, "Unrated (2011)", "Horror"),
         (5, "Nulls (2012)", None)], "movieId long, title string, genres string")
    ratings = spark.createDataFrame(
        [(1, 1, 5.0, 1527811200), (2, 1, 2.0, 1212278400), (3, 1, 3.0, 1180656000), (1, 2, 4.5, 1527811200),
         (2, 3, 4.5, 1527811200), (4, 99, 1.0, 1527811200)],
        "userId long, movieId long, rating double, timestamp long")
    tags = spark.createDataFrame([(1, 1, "a", 1), (1, 1, "b", 2), (1, 1, "c", 3), (3, 2, "d", 4)],
                                 "userId long, movieId long, tag string, timestamp long")
    links = spark.createDataFrame([(1, "0000001", 10), (2, "0000002", None)], "movieId long, imdbId string, tmdbId long")
    return ratings, movies, tags, links


def test_join_sizes(small):
    ratings, movies, tags, links = small
    assert R.rated_movies_join(ratings, movies).count() == 5
    wide = R.wide_ratings(ratings, movies, tags, links)
    assert wide.count() == 7
    assert wide.filter("movieId = 99").count() == 0


def test_unique_counts(small):
    ratings, movies, _, _ = small
    assert R.unique_counts(ratings, movies).collect()[0].asDict() == {"unique_movies": 3, "unique_users": 3}


def test_tag_weighted_means(small):
    ratings, movies, tags, _ = small
    means = {r.movieId: r.avg_rating for r in R.avg_rating_per_movie(R.weighted_ratings(ratings, movies, tags)).collect()}
    assert means == {1: 4.0, 2: 4.5, 3: 4.5}
    plain = {r.movieId: r.avg_rating for r in R.unweighted_avg_rating_per_movie(ratings, movies).collect()}
    assert plain[1] == pytest.approx(10 / 3)


def test_ratings_are_summed_before_titles_join(small):
    ratings, movies, tags, _ = small
    twice = ratings.union(ratings)
    got = R.weighted_ratings(twice, movies, tags).select("movieId", "title", "timestamp", "s", "c", "rows").collect()
    assert sorted(map(tuple, got)) == [
        (1, "Alpha (1995)", 1180656000, 6.0, 2, 2), (1, "Alpha (1995)", 1212278400, 4.0, 2, 2),
        (1, "Alpha (1995)", 1527811200, 30.0, 6, 6), (2, "Beta, The (2000)", 1527811200, 9.0, 2, 2),
        (3, "Gamma (2010)", 1527811200, 9.0, 2, 2)]


def test_many_ratings_are_dealt_to_more_tasks(spark, small):
    ratings, movies, tags, _ = small
    many = spark.range(1000).selectExpr("id AS userId", "1L AS movieId", "4.0D AS rating", "1527811200L AS timestamp")
    weighted = R.weighted_ratings(many, movies, tags, rows_per_task=10)
    assert "100" in re.findall(r"RepartitionByExpression .*?, (\d+)", weighted._jdf.queryExecution().toString())
    assert [(r.genre, r.n_rows) for r in R.genre_yearly_avg_rating(weighted, movies).orderBy("genre").collect()] == [
        ("Comedy", 1002), ("Drama", 1002)]


def test_top_rated_ties_by_id(small):
    ratings, movies, tags, _ = small
    top = R.top_rated(R.avg_rating_per_movie(R.weighted_ratings(ratings, movies, tags)), 2).collect()
    assert [(r.rank, r.movieId) for r in top] == [(1, 2), (2, 3)]


def test_yearly_trend_span(small):
    ratings, movies, tags, _ = small
    trend = [tuple(r) for r in R.yearly_rating_trend(R.weighted_ratings(ratings, movies, tags), "Alpha (1995)").collect()]
    assert trend == [(2008, 2.0), (2018, 5.0)]
    assert R.yearly_rating_trend(R.weighted_ratings(ratings, movies, tags), "No Such Title").count() == 0


def test_genre_means(small):
    ratings, movies, tags, _ = small
    got = {r.genre: r.avg_rating for r in R.genre_avg_rating(R.weighted_ratings(ratings, movies, tags), movies).collect()}
    assert got["(no genres listed)"] == 4.5
    assert got["Comedy"] == pytest.approx(4.0)
    assert got["Drama"] == pytest.approx(24.5 / 6)
    assert "Horror" not in got


def test_genre_membership_positions(spark):
    movies = spark.createDataFrame([(1, "x", "A|B|A"), (2, "y", None), (3, "z", "")], "movieId long, title string, genres string")
    got = sorted(tuple(r) for r in R.genre_membership(movies).collect())
    assert got == [(1, 1, "A"), (1, 2, "B"), (1, 3, "A"), (3, 1, "")]


NAMES = ["wide_ratings", "rated_movies_join", "ratings_with_tags", "ratings_with_links", "readable_rating_times",
         "title_ratings", "title_trailing_years", "unique_counts", "avg_rating_per_movie",
         "unweighted_avg_rating_per_movie", "yearly_rating_trend", "genre_membership", "genre_avg_rating",
         "genre_yearly_avg_rating", "top_rated_movies", "top_rated_per_genre"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, duck001, name):
    import oracle
    oracle.compare(getattr(P, name)(spark, sf001), duck001, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["wide_ratings", "avg_rating_per_movie", "genre_avg_rating", "top_rated_per_genre"])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    import oracle
    oracle.compare(getattr(P, name)(spark, odd), duck_odd, getattr(P, name.upper() + "_SQL"))


def test_approx_unique_counts_within_five_percent(spark, sf001):
    exact = P.unique_counts(spark, sf001).collect()[0]
    approx = P.approx_unique_counts(spark, sf001).collect()[0]
    assert abs(approx.unique_movies - exact.unique_movies) <= 0.05 * exact.unique_movies
    assert abs(approx.unique_users - exact.unique_users) <= 0.05 * exact.unique_users


def test_report_job_writes_five_reports_and_reruns(spark, sf001, tmp_path, duck001):
    import os

    import oracle
    out = str(tmp_path / "reports")
    for _ in range(2):
        means = P.movie_ratings_report(spark, sf001, out)
    oracle.compare(means, duck001, P.AVG_RATING_PER_MOVIE_SQL)
    for report in ("unique_counts", "avg_ratings", "top10_movies", "title_yearly_trend", "genre_avg_ratings"):
        parts = [f for f in os.listdir(os.path.join(out, report)) if f.endswith(".csv")]
        assert len(parts) == 1, report
    header = open(os.path.join(out, "unique_counts", [f for f in os.listdir(os.path.join(out, "unique_counts"))
                                                      if f.endswith(".csv")][0])).readline().strip()
    assert header == "unique_movies,unique_users"


def test_csv_round_trip_keeps_awkward_titles(spark, tmp_path):
    from cadence.sources.csv import read_csv, write_csv
    rows = [(1, ' Leading, "quoted" title ', "A|B"), (2, "Café, L’été (1999)", None), (3, "two\nlines", ""),
            (4, "", "(no genres listed)")]
    df = spark.createDataFrame(rows, "movieId long, title string, genres string")
    path = str(tmp_path / "movies_csv")
    write_csv(df, path)
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, "movieId long, title string, genres string").collect())
    assert back == sorted(rows)
