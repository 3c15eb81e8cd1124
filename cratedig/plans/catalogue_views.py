"""SQL over the full tables, a release sample and its artist synopsis, by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.plans.sampling_jobs import DEFAULT_SEED, sample_and_synopsis
from cratedig.schemas import ARTIST_ID, RELEASE_ID
from cratedig.sources.csv_io import named_view
from cratedig.sources.tables import read_artists, read_releases

VIEW_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS row_count, count(DISTINCT {key}) AS ids FROM {view}"
    for view, key in {
        "releases": RELEASE_ID, "artists": ARTIST_ID, "sampled_releases": RELEASE_ID, "sampled_artists": ARTIST_ID,
    }.items()
)


def catalogue_sql(spark: SparkSession, data_dir: str, query: str = VIEW_SIZES_SQL, k: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The result of ``query``, which may use releases, artists, sampled_releases and sampled_artists.

    The four names stay known to later SQL of the session. The sample and the
    synopsis are written once, so every query sees the same rows.
    """
    sample, synopsis = sample_and_synopsis(spark, data_dir, k, seed)
    named_view(read_releases(spark, data_dir), "releases")
    named_view(read_artists(spark, data_dir), "artists")
    named_view(sample, "sampled_releases")
    named_view(synopsis, "sampled_artists")
    return spark.sql(query)
