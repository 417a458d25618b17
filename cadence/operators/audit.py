"""Audits: what became of the messages of a topic, and what is amiss in the rating catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import strip_ws
from cadence.operators import decode as D

PARTITION = ["topic", "partition"]


def partition_audit(messages: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per topic and partition the range of offsets, and how many messages came again, never came, or were rejected.

    ``rejected`` has each rejected message once. Offsets are counted in bitmaps of 32,768 that tasks combine
    before they are shuffled, so neither payloads nor single offsets travel.
    """
    offset = F.col("offset")
    seen = (messages.filter(F.col("topic").isin(D.TRAFFIC_TOPIC, D.LEVEL_TOPIC))
            .groupBy(*PARTITION, F.bitmap_bucket_number(offset).alias("bucket"))
            .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(offset))).alias("messages"),
                 F.count("*").alias("rows"), F.min("offset").alias("first"), F.max("offset").alias("last"))
            .groupBy(*PARTITION)
            .agg(F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
                 F.sum("messages").alias("messages"), F.sum("rows").alias("rows")))
    lost = rejected.groupBy(*PARTITION).agg(F.count("*").alias("n"))
    rejected_n = F.coalesce("n", F.lit(0))
    return (seen.join(lost, PARTITION, "left")
            .select(*PARTITION, "first_offset", "last_offset", "messages", (F.col("rows") - F.col("messages")).alias("copies"),
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
                    (F.col("messages") - rejected_n).alias("stored"), rejected_n.alias("rejected")))


# ---------------------------------------------------------------- rating catalogue

def _ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Per movie and user: ratings, and how many of them have no value, are copies, or are followed by a later one.

    Each step groups what the one before has summed, so neither copies nor busy movies gather in one task.
    """
    rated = ["movieId", "userId"]
    alike = ratings.groupBy(*rated, "timestamp", "rating").agg(F.count("*").alias("n"))
    moments = alike.groupBy(*rated, "timestamp").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("copies"),
        F.sum(F.when(F.col("rating").isNull(), F.col("n"))).alias("no_rating"))
    dated = F.when(F.col("timestamp").isNotNull(), F.col("n"))
    return moments.groupBy(*rated).agg(
        F.sum("n").alias("ratings"), F.sum("copies").alias("copies"), F.sum("no_rating").alias("no_rating"),
        (F.sum(dated) - F.max_by("n", "timestamp")).alias("superseded"))


def catalogue_issues(movies: DataFrame, ratings: DataFrame, tags: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of each catalogue table that the ratings reports drop, count twice or mix up, by issue.

    Columns: table_name, issue, affected and total (rows of the table). Every issue has its row, also when
    nothing is affected. Each table is read once and summed up to one row per movie; ``movies`` has one
    row per movieId.
    """
    tagged = tags.groupBy("movieId", "userId").agg(
        F.count("*").alias("tags"), F.count_if(F.coalesce(F.length(strip_ws("tag")), F.lit(0)) == 0).alias("no_tag"))
    per_movie = (_ratings_by_user(ratings).join(tagged, ["movieId", "userId"], "full")
                 .withColumn("tags_unrated", F.when(F.col("ratings").isNull(), F.col("tags"))).groupBy("movieId")
                 .agg(*[F.sum(c).alias(c) for c in ("ratings", "copies", "no_rating", "superseded", "tags", "no_tag",
                                                    "tags_unrated")]))
    no_genres = F.coalesce(F.col("genres") == "(no genres listed)", F.lit(True))
    known = movies.select("movieId", F.lit(True).alias("known"), no_genres.alias("no_genres"))
    linked = links.groupBy("movieId").agg(F.count("*").alias("links"))
    everything = known.join(per_movie, "movieId", "full").join(linked, "movieId", "full")
    titles = (movies.filter("title is not null").groupBy("title").agg(F.count("*").alias("n"))
              .agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("shared_title")))
    stray = F.col("known").isNull()
    totals = everything.agg(
        F.count("known").alias("movies"), F.sum("ratings").alias("ratings"), F.sum("tags").alias("tags"),
        F.sum("links").alias("links"), F.count_if(~stray & F.col("ratings").isNull()).alias("movies_unrated"),
        F.count_if(~stray & F.col("links").isNull()).alias("unlinked"), F.count_if("no_genres").alias("no_genres"),
        *[F.sum(F.when(stray, F.col(t))).alias(f"{t}_unknown") for t in ("ratings", "tags", "links")],
        *[F.sum(c).alias(c) for c in ("copies", "no_rating", "superseded", "no_tag", "tags_unrated")])
    issues = [("movies", "unrated", "movies_unrated"), ("movies", "unlinked", "unlinked"),
              ("movies", "shared_title", "shared_title"), ("movies", "no_genres", "no_genres"),
              ("ratings", "unknown_movie", "ratings_unknown"), ("ratings", "no_rating", "no_rating"),
              ("ratings", "copy", "copies"), ("ratings", "superseded", "superseded"),
              ("tags", "unknown_movie", "tags_unknown"), ("tags", "unrated", "tags_unrated"), ("tags", "no_tag", "no_tag"),
              ("links", "unknown_movie", "links_unknown")]
    none = F.lit(0).cast("long")
    return totals.crossJoin(titles).select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(issue).alias("issue"), F.coalesce(count, none).alias("affected"),
                 F.coalesce(table, none).alias("total")) for table, issue, count in issues])))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of movies that the catalogue doesn't have, as they are."""
    return ratings.join(movies.select("movieId"), "movieId", "left_anti").select(*ratings.columns)
