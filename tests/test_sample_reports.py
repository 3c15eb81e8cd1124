"""The single-table reports against independent DuckDB SQL and a hand-built catalogue."""

import os

import pytest

from cratedig.plans import sample_reports as sr
from cratedig.schemas import RELEASE_COLUMNS
from tests.support import assert_same_rows

CASES = [
    (sr.run_top_formats, sr.TOP_FORMATS_SQL),
    (sr.run_top_styles, sr.TOP_STYLES_SQL),
    (sr.run_top_artists, sr.TOP_ARTISTS_SQL),
    (sr.run_top_artists_for_style, sr.TOP_ARTISTS_FOR_METAL_SQL),
    (sr.run_artists_by_genre_count, sr.ARTISTS_BY_GENRE_COUNT_SQL),
    (sr.run_top_artists_for_country, sr.TOP_ARTISTS_IN_GREECE_SQL),
    (sr.run_avg_tracks, sr.AVG_TRACKS_SQL),
    (sr.run_year_prefix_counts, sr.YEAR_PREFIX_COUNTS_SQL),
    (sr.run_releases_per_year, sr.RELEASES_PER_YEAR_1999_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, run, sql, folder):
    data_dir = os.path.join(data_root, folder)
    ordered = "ORDER BY" in sql
    assert_same_rows(run(spark, data_dir), sql, data_dir, ordered=ordered)


def golden_releases(spark):
    """Six hand-made releases covering the cell encodings the reports must tell apart."""
    cols = ["releases_release_id", "artists_artist_id", "artists_artist_name", "release_formats_format_name",
            "release_genres_genre", "release_styles_style", "releases_release_country",
            "releases_release_released", "tracklist_track_duration"]
    rows = [
        ("1", "10", "Ash", "CD", "Rock", "Heavy Metal", "Greece", "1999-03-01", '["1:00","2:00","3:00"]'),
        ("2", "[10,20]", '["Ash","Bay"]', "CD", '["Rock","Pop"]', '["Heavy Metal"]', "UK", "1999", '["1:00",""]'),
        ("3", "[10,10]", "Ash", "Vinyl", "Pop", '["Metal"]', "Greece", "2001", "3:45"),
        ("4", "30", "Ash", "", "Rock", None, "Greece", "Unknown", None),
        ("5", "40", "", None, "", "metalcore", "", "199", "[]"),
        ("6", "99", None, "CD", None, "", None, None, '["1:00","2:00","3:00","4:00"]'),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    from pyspark.sql import functions as F
    return df.select(*[F.col(c) if c in cols else F.lit(None).cast("string").alias(c) for c in RELEASE_COLUMNS])


def test_golden_answers(spark):
    rel = golden_releases(spark)
    assert [tuple(r) for r in sr.top_formats(rel).collect()] == [("CD", 3), ("Vinyl", 1)]
    assert [tuple(r) for r in sr.top_styles(rel).collect()] == [
        ("Heavy Metal", 1), ('["Heavy Metal"]', 1), ('["Metal"]', 1), ("metalcore", 1)]
    assert [tuple(r) for r in sr.top_artists(rel).collect()] == [("Ash", 3), ('["Ash","Bay"]', 1)]
    assert [tuple(r) for r in sr.top_artists_for_style(rel).collect()] == [("Ash", 2), ("", 1)]
    assert [tuple(r) for r in sr.artists_by_genre_count(rel).collect()] == [("Ash", 2), ('["Ash","Bay"]', 1)]
    assert [tuple(r) for r in sr.top_artists_for_country(rel).collect()] == [("Ash", 3)]
    assert [tuple(r) for r in sr.avg_tracks(rel).collect()] == [(1, 1.5)]
    assert [tuple(r) for r in sr.releases_per_year(rel).collect()] == [(1, 1.333333, 2)]
