"""The genre model: learns a planted association and beats the majority genre."""

from pyspark.sql import functions as F

from cratedig.plans import genre_model as gm
from cratedig.schemas import RELEASE_COLUMNS
from cratedig.sources.tables import read_genre_examples


def planted_releases(spark, n=3000):
    """Made-up releases whose genre follows their style (with 10% noise) and some blank genres."""
    styles = ["Heavy Metal", "House", "Bebop", "Punk", "Ambient"]
    genres = ["Rock", "Electronic", "Jazz", "Rock", "Electronic"]
    rows = []
    for i in range(n):
        s = i % len(styles)
        genre = genres[s] if i % 10 else "Pop"
        if i % 50 == 0:
            genre = "" if i % 100 else None
        rows.append((str(i), f'["{styles[s]}","Extra{i % 3}"]', genre, "Vinyl", "UK", f"{1960 + i % 50}-01-01"))
    df = spark.createDataFrame(rows, "releases_release_id string, release_styles_style string, release_genres_genre string, "
                                     "release_formats_format_name string, releases_release_country string, "
                                     "releases_release_released string")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in RELEASE_COLUMNS])


def test_model_learns_a_planted_association(spark):
    accuracy, baseline = gm.held_out_accuracy(planted_releases(spark))
    assert accuracy > 0.85 and accuracy > baseline + 0.3, (accuracy, baseline)


def test_beats_the_majority_genre_on_examples(spark, sf001):
    accuracy, baseline = gm.held_out_accuracy(read_genre_examples(spark, sf001))
    assert accuracy > baseline + 0.2, (accuracy, baseline)


def test_fill_keeps_known_genres_and_fills_blanks(spark):
    releases = planted_releases(spark, 500)
    out = gm.fill_genres(releases)
    assert out.count() == 500
    known = out.where(F.col("release_genres_genre").isNotNull() & (F.col("release_genres_genre") != ""))
    assert known.where(F.col("filled_genre") != F.col("release_genres_genre")).count() == 0
    blanks = out.where(F.col("release_genres_genre").isNull() | (F.col("release_genres_genre") == "")).collect()
    assert len(blanks) == 10
    assert all(r.filled_genre in ("Rock", "Electronic") for r in blanks)
