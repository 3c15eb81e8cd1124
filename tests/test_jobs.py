"""End-to-end jobs: report rows, and agreement when the sample is the whole table."""

from cratedig.plans import jobs
from cratedig.plans.sample_reports import avg_tracks, releases_per_year, top_formats
from cratedig.sources.tables import read_releases


def test_sample_report_job(spark, sf0001):
    rows = jobs.sample_report_job(spark, sf0001, k=100)
    reports = {r.report for r in rows.select("report").distinct().collect()}
    assert len(reports) == 8
    measures = {r.measure for r in rows.where("report IN ('avg_tracks', 'releases_per_year')").collect()}
    releases = read_releases(spark, sf0001)
    assert measures == {*avg_tracks(releases).columns, *releases_per_year(releases).columns}


def test_join_report_job_agreement_is_perfect_when_k_covers_all(spark, sf0001):
    n = read_releases(spark, sf0001).count()
    agreement = {r.report: r for r in jobs.topk_agreement(jobs.join_report_job(spark, sf0001, k=n)).collect()}
    assert set(agreement) == set(jobs.JOIN_REPORTS)
    for row in agreement.values():
        assert row.precision == 1.0 and row.recall == 1.0


def test_report_rows_keep_rank_order(spark, sf0001):
    releases = read_releases(spark, sf0001)
    expected = [r.release_formats_format_name for r in top_formats(releases).collect()]
    rows = jobs.as_report_rows(top_formats(releases), "top_formats", "full", "cnt").orderBy("rank").collect()
    assert [r.label for r in rows] == expected
