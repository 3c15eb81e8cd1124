"""How far the sampled join reports can be trusted, row by row of the full reports.

Every joined count is a sum over units: distinct releases for ``genre_artist``
and ``artist_groups``, sampled rows for ``artist_country``. A unit that the
sample contains with probability p counts 1/p times (Horvitz and Thompson 1952),
so the estimate is unbiased. A release stored in m of n rows is missed by a
sample of k rows with probability C(n - m, k) / C(n, k).

Reported groups are often small in the sample, where a normal interval would
miss too often (a group that was not drawn would get the interval 0 to 0). So
the interval treats the estimate as a scaled Poisson count (Fay and Feuer 1997),
with Byar's closed form for the Poisson limits. Its upper limit allows for one
more unit of the largest size that the group may have. For large counts it
approaches the normal interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators.multivalue import unnest_ids
from cratedig.operators.relational import not_blank
from cratedig.operators.synopsis import join_synopsis
from cratedig.plans.estimates import Z95
from cratedig.plans.join_reports import artist_country, artist_groups, genre_artist, genre_artist_releases, group_member_releases
from cratedig.plans.sampling_jobs import DEFAULT_SEED, ReleaseSample, draw_release_sample
from cratedig.schemas import ARTIST_ID, ARTIST_NAME, COUNTRY, GENRE, RELEASE_ID
from cratedig.sources.kept import keep
from cratedig.sources.tables import read_artists, read_releases

# Rows of no group that are added to the sample when a group's share of it is
# judged, so that a small sample lying wholly in one group isn't taken as proof.
PSEUDO_ROWS = 4


def inclusion_probability(rows: Column, n: int, k: int) -> Column:
    """The chance that a sample of k of n rows holds at least one of ``rows`` given rows.

    C(n - m, k) / C(n, k) is a product of min(m, k) factors that hardly differ;
    all are set to the middle one. With one row or with k = n this is exact.
    """
    few, many = F.least(rows, F.lit(k)), F.greatest(rows, F.lit(k))
    factor = F.greatest(F.lit(0.0), 1 - many / (F.lit(n) - (few - 1) / 2))
    return 1 - F.pow(factor, few)


def unit_sums(units: DataFrame, groups: list[str]) -> DataFrame:
    """Per group the sums an estimate needs, from sampled units.

    A unit adds ``size`` to the group's count, is stored in ``rows`` rows and is
    in the sample with probability ``p``.
    """
    weight, missed = F.col("size") / F.col("p"), 1 - F.col("p")
    return units.groupBy(*groups).agg(
        F.sum("size").cast("bigint").alias("sample_count"),
        F.sum(weight).alias("total"),
        F.sum(missed * weight * weight).alias("squares"),
        F.sum(missed * weight * F.col("rows") / F.col("p")).alias("shared"),
        F.max("size").alias("largest"),
    )


def _poisson_limit(relative_variance: Column, z: float) -> Column:
    """Byar's limit of a Poisson mean, as a multiple of the observed count; 1 / count is its relative variance."""
    return F.pow(F.greatest(F.lit(0.0), 1 - relative_variance / 9 + z * F.sqrt(relative_variance) / 3), F.lit(3.0))


def with_interval(sums: DataFrame, n: int, k: int) -> DataFrame:
    """Add ``estimate``, ``low`` and ``high`` to sums per group (null sums: a group the sample lacks).

    ``largest`` is the size that a unit of the group may have. Units vary
    together because the number of drawn rows is fixed: one more row of one
    unit leaves one less for the others, which ``shared`` takes off.
    """
    total = F.coalesce("total", F.lit(0.0))
    if k >= n:
        return sums.withColumns({"estimate": total, "low": total, "high": total})
    unseen = 1 - k / n
    shared = F.coalesce("shared", F.lit(0.0))
    fixed_size = k / (n * (n - k)) * k / (k + PSEUDO_ROWS)
    variance = F.greatest(F.lit(0.0), F.coalesce("squares", F.lit(0.0)) - shared * shared * fixed_size)
    one_more = F.coalesce("largest", F.lit(1)) * F.lit(n / k)
    upper, upper_variance = total + one_more * unseen, variance + one_more * one_more * unseen
    return sums.withColumns({
        "estimate": total,
        "low": F.when(total > 0, total * _poisson_limit(variance / (total * total), -Z95)).otherwise(F.lit(0.0)),
        "high": upper * _poisson_limit(upper_variance / (upper * upper), Z95),
    })


def report_accuracy(releases: DataFrame, artists: DataFrame, sample: ReleaseSample, synopsis: DataFrame) -> DataFrame:
    """Full count, sampled count, estimate and 95% interval for every row of the three full join reports."""
    n, k, spark = sample.population, sample.size, releases.sparkSession
    sampled_ids = sample.rows.where(F.col(RELEASE_ID).isNotNull()).select(RELEASE_ID).distinct()
    stored = releases.join(sampled_ids, RELEASE_ID, "left_semi").groupBy(RELEASE_ID).agg(F.count("*").alias("rows"))
    chances = keep(spark, stored.withColumn("p", inclusion_probability(F.col("rows"), n, k)), "inclusion")

    def compare(report: str, full: DataFrame, sums: DataFrame) -> DataFrame:
        first, second, count = full.columns[:3]
        sums = sums.withColumnsRenamed({first: "_first", second: "_second"})
        same = F.col(first).eqNullSafe(F.col("_first")) & F.col(second).eqNullSafe(F.col("_second"))
        return with_interval(full.join(sums, same, "left"), n, k).select(
            F.lit(report).alias("report"), F.col(first).cast("string").alias("group_1"), F.col(second).cast("string").alias("group_2"),
            F.col(count).alias("full_count"), F.coalesce("sample_count", F.lit(0).cast("bigint")).alias("sample_count"),
            "estimate", "low", "high",
        )

    def distinct_releases(members: DataFrame, groups: list[str]) -> DataFrame:
        return unit_sums(members.distinct().join(chances, RELEASE_ID).withColumn("size", F.lit(1)), groups)

    by_genre = distinct_releases(genre_artist_releases(sample.rows, synopsis), [GENRE, ARTIST_NAME])
    by_member = distinct_releases(group_member_releases(sample.rows, synopsis), [ARTIST_NAME, "cnt_groups"])

    # A credit to an artist stored several times gives that many joined rows, seen in the sample or not.
    row = F.struct("_metadata.file_path", "_metadata.row_index").alias("row")
    credits = unnest_ids(sample.rows.select("*", row).where(not_blank(COUNTRY)), ARTIST_ID, "artist_id", keep=[COUNTRY, "row"])
    copies = lambda table: table.where(not_blank(ARTIST_NAME)).groupBy(F.col(ARTIST_ID).alias("artist_id"), ARTIST_NAME).agg(F.count("*").alias("copies"))
    per_row = credits.join(copies(synopsis), "artist_id").groupBy("row", ARTIST_NAME, COUNTRY).agg(F.sum("copies").alias("size"))
    by_country = unit_sums(per_row.withColumns({"rows": F.lit(1), "p": F.lit(k / max(n, 1))}), [ARTIST_NAME, COUNTRY])
    by_country = by_country.withColumnRenamed("largest", "seen")
    countries = artist_country(releases, artists)
    most = copies(artists).groupBy(ARTIST_NAME).agg(F.max("copies").alias("most"))
    sized = (
        countries.join(most, ARTIST_NAME)
        .join(by_country, [ARTIST_NAME, COUNTRY], "left")
        .withColumn("largest", F.greatest("most", "seen"))
        .drop("most", "seen", "cnt")
    )
    return (
        compare("genre_artist", genre_artist(releases, artists), by_genre)
        .unionByName(compare("artist_country", countries, sized))
        .unionByName(compare("artist_groups", artist_groups(releases, artists), by_member))
    )


def at_least_one(n: int) -> int:
    """The default sample size: floor(n / 100), at least 1 row."""
    return max(1, n // 100)


def run_report_accuracy(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw and keep a release sample and its synopsis, and compare the join reports on them with the full ones."""
    artists = read_artists(spark, data_dir)
    sample = draw_release_sample(spark, data_dir, at_least_one if k is None else k, seed)
    synopsis = keep(spark, join_synopsis(sample.rows, ARTIST_ID, artists, ARTIST_ID), "artist-synopsis")
    return report_accuracy(read_releases(spark, data_dir), artists, sample, synopsis)
