"""Rating catalogue operators: the tag-weighted wide table and the reports built on it.

The wide table joins every rating of an existing movie to each tag the same user gave the same
movie (or keeps it once without tags), so a rating with k tags counts k times in every mean.
Materialising that table multiplies the heaviest rows; the aggregate reports instead give each
rating the weight ``max(1, k)`` from a pre-aggregated tag count and sum up per movie and year
before titles are joined, which gives identical sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import WHITESPACE_CLASS, strip_ws
from cadence.functions.times import utc_text, utc_year
from cadence.sources.tables import tasks_for

GENRE_SEPARATOR = r"\|"


# ---------------------------------------------------------------- joins and the wide table

def rated_movies_join(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of existing movies with the movie's title and genres (inner join on movieId)."""
    return (ratings.select("movieId", "userId", "rating", "timestamp")
            .join(movies.select("movieId", "title", "genres"), "movieId", "inner")
            .select("movieId", "userId", "rating", "timestamp", "title", "genres"))


def ratings_with_tags(rated: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per matching tag of the same (movieId, userId), or the row once with null tag fields."""
    t = tags.select("movieId", "userId", "tag", F.col("timestamp").alias("tag_timestamp"))
    return rated.join(t, ["movieId", "userId"], "left")


def movies_with_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Movies with imdbId and tmdbId from the (at most one) links row of each."""
    return (movies.select("movieId", "title", "genres")
            .join(links.select("movieId", "imdbId", "tmdbId"), "movieId", "left"))


def ratings_with_links(ratings: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """Ratings of existing movies with title, genres and external ids.

    Links join the movies first, so the many ratings of a busy movie go through a single join.
    """
    return (ratings.select("movieId", "userId", "rating", "timestamp")
            .join(movies_with_links(movies, links), "movieId")
            .select("movieId", "userId", "rating", "timestamp", "title", "genres", "imdbId", "tmdbId"))


def readable_times(df: DataFrame, ts_col: str = "timestamp", text_col: str = "rating_time",
                   year_col: str | None = "year") -> DataFrame:
    """Adds the epoch-second column as UTC text and, optionally, its UTC calendar year."""
    out = df.withColumn(text_col, utc_text(F.col(ts_col)))
    if year_col:
        out = out.withColumn(year_col, utc_year(F.col(ts_col)))
    return out


def wide_ratings(ratings: DataFrame, movies: DataFrame, tags: DataFrame, links: DataFrame) -> DataFrame:
    """The shared wide table: ratings x movies x tags x links with readable rating and tag times."""
    w = ratings_with_tags(ratings_with_links(ratings, movies, links), tags)
    w = readable_times(w, "timestamp", "rating_timestamp_hr", None)
    w = readable_times(w, "tag_timestamp", "tag_timestamp_hr", None)
    return w.select("movieId", "userId", "rating", "timestamp", "title", "genres", "tag",
                    "tag_timestamp", "imdbId", "tmdbId", "rating_timestamp_hr", "tag_timestamp_hr")


def weighted_ratings(ratings: DataFrame, movies: DataFrame, tags: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """What the wide table holds of each existing movie and UTC year, summed up.

    Columns: movieId, timestamp (the first of that year, null for ratings without a time), s (sum of ratings), c (number
    of non-null ratings), rows (all rows), title, genres. Tags are first reduced to one count per (movieId, userId),
    so the join never fans out; a single tag leaves the weight at 1. Titles join the sums, not the many ratings.
    """
    tag_counts = tags.groupBy("movieId", "userId").agg(F.count(F.lit(1)).alias("weight")).filter(F.col("weight") > 1)
    ratings = ratings.select("movieId", "userId", "rating", "timestamp")
    tasks = tasks_for(ratings, rows_per_task)
    if tasks > ratings.sparkSession.sparkContext.defaultParallelism:
        ratings = ratings.repartition(tasks, "movieId", "userId")
    rating, weight = F.col("rating"), F.coalesce(F.col("weight"), F.lit(1))
    sums = (ratings.join(tag_counts, ["movieId", "userId"], "left")
            .groupBy("movieId", utc_year(F.col("timestamp")).alias("__year"), F.isnull("timestamp").alias("__undated"))
            .agg(F.min("timestamp").alias("timestamp"), F.sum(rating * weight).alias("s"),
                 F.sum(F.when(rating.isNotNull(), weight)).alias("c"), F.sum(weight).alias("rows"))
            .drop("__year", "__undated"))
    return sums.join(movies.select("movieId", "title", "genres"), "movieId")


def _weighted_mean() -> Column:
    return F.try_divide(F.sum("s"), F.sum("c"))


# ---------------------------------------------------------------- title filters

def title_ratings(wide: DataFrame, title: str) -> DataFrame:
    """Rows of one title by exact match (movies sharing the title are merged), with the UTC year."""
    return (wide.filter(F.col("title") == F.lit(title))
            .withColumn("year", utc_year(F.col("timestamp"))))


def trailing_years(df: DataFrame, span: int = 10, group_cols: tuple[str, ...] = ("title",)) -> DataFrame:
    """Rows whose year lies in [latest - span, latest], latest being the group's last dated year.

    The latest year is an aggregate joined back on the group key, so it never leaves the cluster.
    """
    dated = df.filter(F.col("year").isNotNull())
    latest = dated.groupBy(*group_cols).agg(F.max("year").alias("__latest"))
    return (dated.join(latest, list(group_cols), "inner")
            .filter(F.col("year").between(F.col("__latest") - span, F.col("__latest")))
            .drop("__latest"))


# ---------------------------------------------------------------- aggregates

def unique_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Exact distinct movies and users among ratings of existing movies (one row)."""
    rated = ratings.select("movieId", "userId").join(movies.select("movieId"), "movieId", "left_semi")
    return rated.agg(F.count_distinct("movieId").alias("unique_movies"),
                     F.count_distinct("userId").alias("unique_users"))


def approx_unique_counts(ratings: DataFrame, movies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation ``rsd``), one row."""
    rated = ratings.select("movieId", "userId").join(movies.select("movieId"), "movieId", "left_semi")
    return rated.agg(F.approx_count_distinct("movieId", rsd).cast("long").alias("unique_movies"),
                     F.approx_count_distinct("userId", rsd).cast("long").alias("unique_users"))


def avg_rating_per_movie(weighted: DataFrame) -> DataFrame:
    """Tag-weighted mean rating per (movieId, title)."""
    return (weighted.groupBy("movieId", "title")
            .agg(_weighted_mean().alias("avg_rating")))


def unweighted_avg_rating_per_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Plain mean rating per movie, each ratings row once, with the non-null count.

    Ratings are reduced to a row per movie before titles are joined, so a busy movie costs no more.
    """
    means = ratings.groupBy("movieId").agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings"))
    return means.join(movies.select("movieId", "title"), "movieId").select("movieId", "title", "avg_rating", "n_ratings")


def yearly_rating_trend(weighted: DataFrame, title: str, span: int = 10) -> DataFrame:
    """Tag-weighted mean rating per year of one title over its latest ``span`` + 1 years."""
    rows = trailing_years(title_ratings(weighted, title), span)
    return (rows.groupBy("year").agg(_weighted_mean().alias("avg_rating"))
            .orderBy("year"))


def genre_membership(movies: DataFrame) -> DataFrame:
    """One row per movie and pipe-separated genre piece, pieces kept exactly as written."""
    return (movies.select("movieId", F.posexplode(F.split(F.col("genres"), GENRE_SEPARATOR, -1))
                          .alias("pos", "genre"))
            .select("movieId", (F.col("pos") + 1).cast("int").alias("position"), "genre"))


def _movie_sums(weighted: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per movie (and extra keys): weighted rating sum, weighted non-null count and wide-row count."""
    return weighted.groupBy("movieId", *extra_keys).agg(*[F.sum(c).alias(c) for c in ("s", "c", "rows")])


def genre_avg_rating(weighted: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag-weighted mean rating per genre; a rating counts fully in each genre of its movie.

    Ratings are summed per movie before the genre fan-out, so the shuffle carries one row per
    movie instead of one per rating and genre.
    """
    sums = _movie_sums(weighted)
    return (sums.join(genre_membership(movies), "movieId")
            .groupBy("genre")
            .agg(_weighted_mean().alias("avg_rating"))
            .orderBy(F.desc_nulls_last("avg_rating"), "genre"))


def genre_yearly_avg_rating(weighted: DataFrame, movies: DataFrame) -> DataFrame:
    """Tag-weighted mean rating and wide-row count per (genre, UTC rating year)."""
    dated = (weighted.filter(F.col("timestamp").isNotNull())
             .withColumn("year", utc_year(F.col("timestamp"))))
    sums = _movie_sums(dated, ("year",))
    return (sums.join(genre_membership(movies), "movieId")
            .groupBy("genre", "year")
            .agg(_weighted_mean().alias("avg_rating"),
                 F.sum("rows").cast("long").alias("n_rows")))


def _rank_order() -> list[Column]:
    return [F.desc_nulls_last("avg_rating"), F.asc("movieId")]


def top_rated(avg_ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest means, ties by ascending movieId, null means last, ranked 1..k."""
    top = avg_ratings.orderBy(*_rank_order()).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int"))
            .select("rank", "movieId", "title", "avg_rating"))


def top_rated_per_genre(avg_ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` highest movie means ranked 1..k (ties by movieId, null means last).

    ``row_number() <= k`` lets Spark cut each genre to k rows on the map side before the shuffle.
    """
    genres = genre_membership(movies).select("movieId", "genre").distinct()
    g = avg_ratings.join(genres, "movieId")
    w = Window.partitionBy("genre").orderBy(*_rank_order())
    return (g.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("genre", "rank", "movieId", "title", "avg_rating"))


# ---------------------------------------------------------------- what users say

def tag_profile(tags: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movie and tag, spellings merged: how many users gave it and the mean of their ratings of the movie.

    Spellings that differ in case and white space are one tag; null and blank tags are none. Each rating
    counts once for a tag, however often its user gave it. Ratings are summed per user before they meet the
    tags, so a busy movie is spread over its users.
    """
    merged = F.lower(F.regexp_replace(strip_ws(F.col("tag")), f"{WHITESPACE_CLASS}+", " "))
    given = tags.select("movieId", "userId", merged.alias("tag")).filter("length(tag) > 0").distinct()
    opinion = ratings.groupBy("movieId", "userId").agg(F.sum("rating").alias("stars"), F.count("rating").alias("n"))
    return (given.join(opinion, ["movieId", "userId"], "left").groupBy("movieId", "tag")
            .agg(F.count("*").alias("users"), F.try_divide(F.sum("stars"), F.sum("n")).alias("avg_rating"))
            .join(movies.select("movieId", "title"), "movieId")
            .select("movieId", "tag", "title", "users", "avg_rating"))
