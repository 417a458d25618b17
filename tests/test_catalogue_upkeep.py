"""The audit of the rating catalogue and what users say about each movie."""

import pytest

from cadence.operators import audit as A
from cadence.operators import ratings as R
from cadence.plans import ratings as P
from cadence.sources.tables import SCHEMAS
from oracle import compare


def test_equal_sql(spark, sf001, odd, duck001, duck_odd, tmp_path):
    for i, (folder, con) in enumerate(((sf001, duck001), (odd, duck_odd))):
        orphans = str(tmp_path / f"orphans{i}")
        for _ in range(2):  # a second audit replaces the first one's table
            compare(P.catalogue_audit(spark, folder, orphans), con, P.CATALOGUE_AUDIT_SQL)
        compare(spark.read.parquet(orphans), con, "SELECT * FROM ratings WHERE movieId NOT IN (SELECT movieId FROM movies)")
        compare(P.movie_tag_profile(spark, folder), con, P.MOVIE_TAG_PROFILE_SQL)


@pytest.fixture(scope="module")
def tables(spark):
    """A title that two movies share, copies, repeated ratings with and without times, and unknown movies."""
    rows = {"movies": [(1, "Twin", "Drama"), (2, "Twin", None), (3, "Alone", "(no genres listed)")],
            "ratings": [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 2.0, 20), (1, 1, None, None), (2, 1, 5.0, None),
                        (2, 1, 5.0, None), (3, 2, 1.0, 7), (3, 2, 2.0, 7), (4, 9, 3.0, 1)],
            "tags": [(1, 1, " So  Bad ", 1), (1, 1, "so\tbad", 2), (2, 1, "SO BAD", 3), (3, 1, "Élan", 4), (1, 1, " \n ", 5),
                     (1, 2, None, 6), (4, 9, "lost", 7)],
            "links": [(1, "0000001", None), (8, "0000008", 8)]}
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def test_issues_of_a_small_catalogue(tables):
    got = {(r.table_name, r.issue): (r.affected, r.total) for r in A.catalogue_issues(**tables).collect()}
    assert got == {
        ("movies", "unrated"): (1, 3), ("movies", "unlinked"): (2, 3), ("movies", "shared_title"): (2, 3),
        ("movies", "no_genres"): (2, 3), ("ratings", "unknown_movie"): (1, 9), ("ratings", "no_rating"): (1, 9),
        ("ratings", "copy"): (2, 9), ("ratings", "superseded"): (2, 9), ("tags", "unknown_movie"): (1, 7),
        ("tags", "unrated"): (2, 7), ("tags", "no_tag"): (2, 7), ("links", "unknown_movie"): (1, 2)}


def test_empty_catalogue_has_every_issue(tables):
    got = A.catalogue_issues(**{name: t.limit(0) for name, t in tables.items()}).collect()
    assert len(got) == 12 and {(r.affected, r.total) for r in got} == {(0, 0)}


def test_tags_with_spellings_merged(tables):
    got = R.tag_profile(tables["tags"], tables["movies"], tables["ratings"]).collect()
    assert sorted(map(tuple, got)) == [(1, "so bad", "Twin", 2, 4.0), (1, "élan", "Twin", 1, None)]
