"""Counts over ranges of years, from bitmaps, equal distinct counts over the releases."""

import os

import pytest
from pyspark.sql import functions as F

from cratedig.operators.multivalue import unnest_values
from cratedig.plans import year_ranges as yr
from cratedig.schemas import RELEASE_ID, RELEASED, STYLE
from cratedig.sources.tables import read_releases
from tests.support import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_range_from_the_same_bitmaps(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    releases = read_releases(spark, data_dir)
    bitmaps = yr.style_bitmaps(spark, releases)
    assert_same_rows(yr.releases_between(bitmaps, 1990, 1999), yr.STYLE_RELEASES_1990S_SQL, data_dir)
    year = F.substring(RELEASED, 1, 4)
    for first, last in ((2000, 2000), (1920, 2026), (2030, 2040)):
        inside = releases.where(year.rlike(r"^[0-9]{4}\z") & year.between(str(first), str(last)))
        counted = unnest_values(inside, STYLE, "style", keep=[RELEASE_ID]).groupBy("style").agg(F.count_distinct(RELEASE_ID).alias("releases"))
        assert set(map(tuple, yr.releases_between(bitmaps, first, last).collect())) == set(map(tuple, counted.collect()))
