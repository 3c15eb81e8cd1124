"""Plan checks: reports stay in the JVM, never pair rows by a Cartesian product,
read only the columns they use and parse a multi-valued cell once per row."""

import re

import pytest

from cratedig.operators.multivalue import unnest_ids, unnest_values
from cratedig.plans import catalogue, join_reports, quality, sample_reports

REPORTS = [
    sample_reports.run_top_formats,
    sample_reports.run_top_styles,
    sample_reports.run_top_artists,
    sample_reports.run_top_artists_for_style,
    sample_reports.run_artists_by_genre_count,
    sample_reports.run_top_artists_for_country,
    sample_reports.run_avg_tracks,
    sample_reports.run_releases_per_year,
    join_reports.run_genre_artist_full,
    join_reports.run_artist_country_full,
    join_reports.run_artist_groups_full,
    join_reports.run_artist_group_counts,
    catalogue.run_release_artist_pairs,
    catalogue.run_label_artist_counts,
    catalogue.run_release_master_versions,
    catalogue.run_extraartist_role_counts,
    catalogue.run_style_value_counts,
    catalogue.run_style_cooccurrence,
    catalogue.run_artist_collaborations,
    catalogue.run_artist_year_activity,
    catalogue.run_top_artist_per_country,
    catalogue.run_dangling_artist_credits,
    catalogue.run_artists_without_releases,
    catalogue.run_credited_name_mismatches,
    catalogue.run_longest_releases,
    quality.run_release_id_conflicts,
    quality.run_malformed_multivalue_cells,
]


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", REPORTS, ids=lambda f: f.__name__)
def test_report_plans_stay_in_the_jvm_without_pairing_all_rows(spark, sf001, run):
    plan = _executed(run(spark, sf001))
    for operator in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_scans_read_only_the_columns_used(spark, sf001):
    plan = _executed(sample_reports.run_top_artists(spark, sf001))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all(
        sorted(f.split(":")[0] for f in schema.split(",")) == ["artists_artist_name", "releases_release_id"]
        for schema in read
    )
    assert "PushedFilters: [IsNotNull(artists_artist_name)" in plan


@pytest.mark.parametrize("unnest", [unnest_ids, unnest_values], ids=lambda f: f.__name__)
def test_unnesting_parses_each_cell_in_one_operator(spark, unnest):
    df = spark.createDataFrame([("1", '["10","20"]'), ("2", "30"), ("3", None)], "r string, c string")
    plan = _executed(unnest(df, "c", "v", keep=["r"]))
    parsing = [line for line in plan.splitlines() if "parseJson" in line]
    assert parsing and not any(line.lstrip(" :+-").startswith("Filter") for line in parsing)
