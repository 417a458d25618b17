"""Rating catalogue jobs over a folder holding movies, ratings, tags and links tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import audit as A
from cadence.operators import ratings as R
from cadence.operators import recommend as RC
from cadence.session import scratch_path
from cadence.sources.csv import read_csv, write_csv
from cadence.sources.tables import load_table

DEFAULT_TITLE = "Paper Lanterns (1995)"


def _tables(spark: SparkSession, folder: str):
    return (load_table(spark, folder, "ratings"), load_table(spark, folder, "movies"),
            load_table(spark, folder, "tags"), load_table(spark, folder, "links"))


def _weighted(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies, tags, _ = _tables(spark, folder)
    return R.weighted_ratings(ratings, movies, tags)


def wide_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings joined to movies, tags and links with readable rating and tag times."""
    return R.wide_ratings(*_tables(spark, folder))


def rated_movies_join(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies, _, _ = _tables(spark, folder)
    return R.rated_movies_join(ratings, movies)


def ratings_with_tags(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies, tags, _ = _tables(spark, folder)
    return R.ratings_with_tags(R.rated_movies_join(ratings, movies), tags)


def ratings_with_links(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies, _, links = _tables(spark, folder)
    return R.ratings_with_links(ratings, movies, links)


def readable_rating_times(spark: SparkSession, folder: str) -> DataFrame:
    ratings = load_table(spark, folder, "ratings")
    return R.readable_times(ratings.select("userId", "movieId", "rating", "timestamp"))


def title_ratings(spark: SparkSession, folder: str, title: str = DEFAULT_TITLE) -> DataFrame:
    rows = R.title_ratings(R.wide_ratings(*_tables(spark, folder)), title)
    return rows.select("movieId", "userId", "rating", "timestamp", "tag", "year")


def title_trailing_years(spark: SparkSession, folder: str, title: str = DEFAULT_TITLE,
                         span: int = 10) -> DataFrame:
    rows = R.title_ratings(R.wide_ratings(*_tables(spark, folder)), title)
    return R.trailing_years(rows, span).select("movieId", "userId", "rating", "timestamp", "tag", "year")


def unique_counts(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies, _, _ = _tables(spark, folder)
    return R.unique_counts(ratings, movies)


def approx_unique_counts(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies, _, _ = _tables(spark, folder)
    return R.approx_unique_counts(ratings, movies)


def avg_rating_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return R.avg_rating_per_movie(_weighted(spark, folder))


def unweighted_avg_rating_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    ratings, movies, _, _ = _tables(spark, folder)
    return R.unweighted_avg_rating_per_movie(ratings, movies)


def yearly_rating_trend(spark: SparkSession, folder: str, title: str = DEFAULT_TITLE,
                        span: int = 10) -> DataFrame:
    return R.yearly_rating_trend(_weighted(spark, folder), title, span)


def genre_membership(spark: SparkSession, folder: str) -> DataFrame:
    return R.genre_membership(load_table(spark, folder, "movies"))


def genre_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    return R.genre_avg_rating(_weighted(spark, folder), load_table(spark, folder, "movies"))


def genre_yearly_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    return R.genre_yearly_avg_rating(_weighted(spark, folder), load_table(spark, folder, "movies"))


def top_rated_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_rated(R.avg_rating_per_movie(_weighted(spark, folder)), k)


def top_rated_per_genre(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    means = R.avg_rating_per_movie(_weighted(spark, folder))
    return R.top_rated_per_genre(means, load_table(spark, folder, "movies"), k)


# ---------------------------------------------------------------- report job and CSV round trip

CATALOGUE_SCHEMAS = {
    "movies": "movieId long, title string, genres string",
    "ratings": "userId long, movieId long, rating double, timestamp long",
    "tags": "userId long, movieId long, tag string, timestamp long",
    "links": "movieId long, imdbId string, tmdbId long",
}
MEANS_SCHEMA = "movieId long, title string, avg_rating double"


def ratings_report_job(spark: SparkSession, ratings: DataFrame, movies: DataFrame, tags: DataFrame,
                       out_dir: str, title: str = DEFAULT_TITLE, span: int = 10) -> DataFrame:
    """The whole ratings job: writes five headed single-file CSV reports under ``out_dir``.

    Reports: unique_counts, avg_ratings, top10_movies, title_yearly_trend and genre_avg_ratings.
    Each replaces the previous run's report of the same name. The shared weighted ratings are
    persisted once because every report re-reads them, and the five independent writes are
    submitted together so Spark can run their jobs side by side. Returns the per-movie means.
    """
    weighted = R.weighted_ratings(ratings, movies, tags).persist()
    try:
        means = R.avg_rating_per_movie(weighted)
        reports = {
            "unique_counts": R.unique_counts(ratings, movies),
            "avg_ratings": means,
            "top10_movies": R.top_rated(means, 10).select("movieId", "title", "avg_rating"),
            "title_yearly_trend": R.yearly_rating_trend(weighted, title, span),
            "genre_avg_ratings": R.genre_avg_rating(weighted, movies),
        }
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            futures = [pool.submit(write_csv, df, f"{out_dir}/{name}") for name, df in reports.items()]
            for f in futures:
                f.result()
    finally:
        weighted.unpersist()
    return read_csv(spark, f"{out_dir}/avg_ratings", MEANS_SCHEMA)


def movie_ratings_report(spark: SparkSession, folder: str, out_dir: str | None = None,
                         title: str = DEFAULT_TITLE, span: int = 10) -> DataFrame:
    ratings, movies, tags, _ = _tables(spark, folder)
    out_dir = out_dir or scratch_path(spark, "movie_ratings_report")
    return ratings_report_job(spark, ratings, movies, tags, out_dir, title, span)


def export_means_csv(spark: SparkSession, means: DataFrame, path: str) -> DataFrame:
    """Write per-movie means as one headed CSV file (replacing earlier output) and read it back."""
    write_csv(means.select("movieId", "title", "avg_rating"), path)
    return read_csv(spark, path, MEANS_SCHEMA)


def report_csv_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    means = R.avg_rating_per_movie(_weighted(spark, folder))
    return export_means_csv(spark, means, path or scratch_path(spark, "report_csv_export"))


def movie_recommender(spark: SparkSession, folder: str, out_dir: str | None = None, cut: int = 1_640_995_200,
                      k: int = 10) -> DataFrame:
    """Learn from ratings before ``cut`` (epoch seconds) and predict the later ones of known users and movies.

    Returns those with the mean of the pair's later ratings. Writes to ``out_dir``, which must be new: the
    recommendations of ``k`` unrated movies per user, the test_error beside that of always guessing the mean, the
    predictions, and the model.
    """
    ratings, movies, _, _ = _tables(spark, folder)
    out_dir = out_dir or scratch_path(spark, "movie_recommender")
    rows = RC.usable(ratings, movies)
    past, later = rows.filter(F.col("timestamp") < cut), rows.filter(F.col("timestamp") >= cut)
    if past.isEmpty():
        return spark.createDataFrame([], "userId long, movieId long, rating double, prediction double")
    tastes = RC.learn(past, f"{out_dir}/model")
    pairs = later.groupBy("userId", "movieId").agg(F.avg("rating").alias("rating"))
    RC.predict(pairs, tastes).write.parquet(f"{out_dir}/predictions")
    predicted = spark.read.parquet(f"{out_dir}/predictions")
    RC.test_error(predicted, tastes.mean).write.parquet(f"{out_dir}/test_error")
    RC.recommend(tastes, ratings, k).write.parquet(f"{out_dir}/recommendations")
    return predicted


def movie_tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """What users say about each movie: its tags, how many users gave each, and how those rated the movie."""
    ratings, movies, tags, _ = _tables(spark, folder)
    return R.tag_profile(tags, movies, ratings)


def catalogue_audit(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """How many rows of each catalogue table the ratings reports drop, count twice or mix up.

    Ratings of unknown movies are written to ``quarantine_path`` in place of those of an earlier audit there.
    """
    ratings, movies, tags, links = _tables(spark, folder)
    path = quarantine_path or scratch_path(spark, "orphan_ratings")
    A.orphan_ratings(ratings, movies).write.mode("overwrite").parquet(path)
    return A.catalogue_issues(movies, ratings, tags, links)


# ---------------------------------------------------------------- DuckDB statements of the same results

_WIDE_CTE = """
WITH rated AS (
  SELECT r.movieId, r.userId, r.rating, r."timestamp", m.title, m.genres
  FROM ratings r JOIN movies m ON r.movieId = m.movieId),
wide AS (
  SELECT rated.*, t.tag, t."timestamp" AS tag_timestamp
  FROM rated LEFT JOIN tags t ON rated.movieId = t.movieId AND rated.userId = t.userId)
"""

RATED_MOVIES_JOIN_SQL = """
SELECT r.movieId, r.userId, r.rating, r."timestamp", m.title, m.genres
FROM ratings r JOIN movies m ON r.movieId = m.movieId
"""

RATINGS_WITH_TAGS_SQL = _WIDE_CTE + "SELECT * FROM wide"

RATINGS_WITH_LINKS_SQL = """
SELECT r.movieId, r.userId, r.rating, r."timestamp", m.title, m.genres, l.imdbId, l.tmdbId
FROM ratings r JOIN movies m ON r.movieId = m.movieId LEFT JOIN links l ON r.movieId = l.movieId
"""

WIDE_RATINGS_SQL = _WIDE_CTE + """
SELECT w.movieId, w.userId, w.rating, w."timestamp", w.title, w.genres, w.tag, w.tag_timestamp,
       l.imdbId, l.tmdbId,
       strftime(make_timestamp(w."timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') AS rating_timestamp_hr,
       strftime(make_timestamp(w.tag_timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS tag_timestamp_hr
FROM wide w LEFT JOIN links l ON w.movieId = l.movieId
"""

READABLE_RATING_TIMES_SQL = """
SELECT userId, movieId, rating, "timestamp",
       strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') AS rating_time,
       CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year
FROM ratings
"""

TITLE_RATINGS_SQL = _WIDE_CTE + """
SELECT movieId, userId, rating, "timestamp", tag,
       CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year
FROM wide WHERE title = 'Paper Lanterns (1995)'
"""

TITLE_TRAILING_YEARS_SQL = _WIDE_CTE + """,
t AS (SELECT movieId, userId, rating, "timestamp", tag,
             CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year
      FROM wide WHERE title = 'Paper Lanterns (1995)')
SELECT * FROM t WHERE year IS NOT NULL
  AND year BETWEEN (SELECT max(year) FROM t) - 10 AND (SELECT max(year) FROM t)
"""

UNIQUE_COUNTS_SQL = """
SELECT count(DISTINCT r.movieId) AS unique_movies, count(DISTINCT r.userId) AS unique_users
FROM ratings r JOIN movies m ON r.movieId = m.movieId
"""

AVG_RATING_PER_MOVIE_SQL = _WIDE_CTE + """
SELECT movieId, title, avg(rating) AS avg_rating FROM wide GROUP BY movieId, title
"""

UNWEIGHTED_AVG_RATING_PER_MOVIE_SQL = """
SELECT r.movieId, m.title, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM ratings r JOIN movies m ON r.movieId = m.movieId GROUP BY r.movieId, m.title
"""

YEARLY_RATING_TREND_SQL = _WIDE_CTE + """,
t AS (SELECT rating, CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year
      FROM wide WHERE title = 'Paper Lanterns (1995)' AND "timestamp" IS NOT NULL)
SELECT year, avg(rating) AS avg_rating FROM t
WHERE year BETWEEN (SELECT max(year) FROM t) - 10 AND (SELECT max(year) FROM t)
GROUP BY year ORDER BY year
"""

GENRE_MEMBERSHIP_SQL = """
SELECT movieId, CAST(i AS INTEGER) AS position, string_split(genres, '|')[i] AS genre
FROM movies, LATERAL (SELECT unnest(generate_series(1, len(string_split(genres, '|')))) AS i)
WHERE genres IS NOT NULL
"""

GENRE_AVG_RATING_SQL = _WIDE_CTE + """,
g AS (""" + GENRE_MEMBERSHIP_SQL + """)
SELECT g.genre, avg(w.rating) AS avg_rating FROM wide w JOIN g ON w.movieId = g.movieId
GROUP BY g.genre ORDER BY avg_rating DESC NULLS LAST
"""

GENRE_YEARLY_AVG_RATING_SQL = _WIDE_CTE + """,
g AS (""" + GENRE_MEMBERSHIP_SQL + """)
SELECT g.genre, CAST(year(make_timestamp(w."timestamp" * 1000000)) AS INTEGER) AS year,
       avg(w.rating) AS avg_rating, count(*) AS n_rows
FROM wide w JOIN g ON w.movieId = g.movieId
WHERE w."timestamp" IS NOT NULL
GROUP BY 1, 2
"""

TOP_RATED_MOVIES_SQL = _WIDE_CTE + """,
a AS (SELECT movieId, title, avg(rating) AS avg_rating FROM wide GROUP BY movieId, title)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, movieId) AS INTEGER) AS rank,
       movieId, title, avg_rating
FROM a ORDER BY rank LIMIT 10
"""

TOP_RATED_PER_GENRE_SQL = _WIDE_CTE + """,
a AS (SELECT movieId, title, avg(rating) AS avg_rating FROM wide GROUP BY movieId, title),
g AS (SELECT DISTINCT movieId, genre FROM (""" + GENRE_MEMBERSHIP_SQL + """)),
r AS (SELECT g.genre, a.movieId, a.title, a.avg_rating,
             row_number() OVER (PARTITION BY g.genre ORDER BY a.avg_rating DESC NULLS LAST, a.movieId) AS rank
      FROM a JOIN g ON a.movieId = g.movieId)
SELECT genre, CAST(rank AS INTEGER) AS rank, movieId, title, avg_rating FROM r WHERE rank <= 10
"""

MOVIE_RATINGS_REPORT_SQL = AVG_RATING_PER_MOVIE_SQL
REPORT_CSV_EXPORT_SQL = AVG_RATING_PER_MOVIE_SQL

_BLANK = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

MOVIE_TAG_PROFILE_SQL = f"""
WITH t AS (SELECT DISTINCT movieId, userId, lower(trim(regexp_replace(tag, '{_BLANK}', ' ', 'g'))) AS tag FROM tags)
SELECT t.movieId, t.tag, m.title, count(DISTINCT t.userId) AS users, avg(r.rating) AS avg_rating
FROM t JOIN movies m ON m.movieId = t.movieId LEFT JOIN ratings r ON r.movieId = t.movieId AND r.userId = t.userId
WHERE t.tag <> '' GROUP BY ALL
"""

CATALOGUE_AUDIT_SQL = f"""
WITH latest AS (SELECT userId, movieId, max("timestamp") AS last_time FROM ratings GROUP BY ALL),
issues AS (
  SELECT 'movies' AS table_name, 'unrated' AS issue, count(*) AS affected FROM movies WHERE movieId NOT IN (SELECT movieId FROM ratings)
  UNION ALL SELECT 'movies', 'unlinked', count(*) FROM movies WHERE movieId NOT IN (SELECT movieId FROM links)
  UNION ALL SELECT 'movies', 'shared_title', count(*) FROM movies m
            WHERE EXISTS (SELECT 1 FROM movies o WHERE o.title = m.title AND o.movieId <> m.movieId)
  UNION ALL SELECT 'movies', 'no_genres', count(*) FROM movies WHERE genres IS NULL OR genres = '(no genres listed)'
  UNION ALL SELECT 'ratings', 'unknown_movie', count(*) FROM ratings WHERE movieId NOT IN (SELECT movieId FROM movies)
  UNION ALL SELECT 'ratings', 'no_rating', count(*) FROM ratings WHERE rating IS NULL
  UNION ALL SELECT 'ratings', 'copy', (SELECT count(*) FROM ratings) - count(*)
            FROM (SELECT DISTINCT userId, movieId, rating, "timestamp" FROM ratings)
  UNION ALL SELECT 'ratings', 'superseded', count(*) FROM ratings JOIN latest USING (userId, movieId) WHERE "timestamp" < last_time
  UNION ALL SELECT 'tags', 'unknown_movie', count(*) FROM tags WHERE movieId NOT IN (SELECT movieId FROM movies)
  UNION ALL SELECT 'tags', 'unrated', count(*) FROM tags t ANTI JOIN ratings r ON r.userId = t.userId AND r.movieId = t.movieId
  UNION ALL SELECT 'tags', 'no_tag', count(*) FROM tags WHERE tag IS NULL OR regexp_replace(tag, '{_BLANK}', '', 'g') = ''
  UNION ALL SELECT 'links', 'unknown_movie', count(*) FROM links WHERE movieId NOT IN (SELECT movieId FROM movies))
SELECT table_name, issue, affected, total FROM issues JOIN (
  SELECT 'movies' AS table_name, count(*) AS total FROM movies UNION ALL SELECT 'ratings', count(*) FROM ratings
  UNION ALL SELECT 'tags', count(*) FROM tags UNION ALL SELECT 'links', count(*) FROM links) USING (table_name)
"""
