"""Catalogue reports beyond the original eight: per-row views, value-level
counts, co-occurrence, referential checks and per-country winners.

Counting notes that hold throughout:

* "distinct releases" counts distinct ``releases_release_id`` values, so repeated
  rows, an id listed twice and later corrections of a release count once;
  Spark plans these counts with a map-side partial step, so a hot value is
  combined before the shuffle.
* Pairs (styles, collaborators) are formed inside one row's own list, never by
  joining a group with itself, so their number is bounded by the cells' sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.dates import year_prefix
from cratedig.functions.multivalue import element_count, id_list, is_json_array, json_elements, matches_target, value_list
from cratedig.operators.multivalue import explode_rows, multivalue_join, unnest_ids, unnest_values
from cratedig.operators.relational import filter_not_blank, group_count, group_count_distinct, not_blank
from cratedig.plans import duck_sql as rs
from cratedig.schemas import (
    ARTIST_ID,
    ARTIST_NAME,
    COMPANY_ROLE,
    COUNTRY,
    DURATIONS,
    EXTRA_ROLE,
    GENRE,
    GROUPS,
    LABEL_ID,
    MAIN_RELEASE,
    MASTER_ID,
    RELEASE_ID,
    RELEASED,
    STYLE,
)
from cratedig.sources.tables import read_artists, read_releases

# ---------------------------------------------------------------- per-row views


def releases_matching(releases: DataFrame, column: str, target: str) -> DataFrame:
    """Release rows whose multi-valued ``column`` matches ``target``, with the raw cell."""
    return releases.where(matches_target(column, target)).select(RELEASE_ID, column)


def release_track_counts(releases: DataFrame) -> DataFrame:
    return releases.select(RELEASE_ID, element_count(DURATIONS).alias("track_count"))


def release_artist_credits(releases: DataFrame) -> DataFrame:
    """One row per credited artist id; repeats stay and a null cell gives none."""
    return unnest_ids(releases, ARTIST_ID, "artist_id", keep=[RELEASE_ID])


def artist_group_memberships(artists: DataFrame) -> DataFrame:
    """One row per group id listed on an artists row ('' gives the id '')."""
    return unnest_ids(artists, GROUPS, "group_id", keep=[ARTIST_ID, ARTIST_NAME])


def release_artist_pairs(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """Credited ids joined to every artists row with that id (inner; repeats multiply)."""
    return multivalue_join(releases, ARTIST_ID, artists, ARTIST_ID, [RELEASE_ID], [ARTIST_NAME]).select(
        RELEASE_ID, "artist_id", ARTIST_NAME
    )


# ------------------------------------------------------------- value-level counts


def id_release_counts(releases: DataFrame, column: str, id_name: str) -> DataFrame:
    """Distinct releases per non-'' id listed in ``column``."""
    ids = unnest_ids(releases, column, id_name, keep=[RELEASE_ID], drop_empty=True)
    return group_count_distinct(ids, [id_name], RELEASE_ID, "releases")


def artist_release_counts(releases: DataFrame) -> DataFrame:
    return id_release_counts(releases, ARTIST_ID, "artist_id")


def label_release_counts(releases: DataFrame) -> DataFrame:
    return id_release_counts(releases, LABEL_ID, "label_id")


def value_release_counts(releases: DataFrame, column: str, value_name: str) -> DataFrame:
    """Distinct releases per single value: array cells count each element, plain cells themselves."""
    values = unnest_values(releases, column, value_name, keep=[RELEASE_ID])
    return group_count_distinct(values, [value_name], RELEASE_ID, "releases")


def genre_value_counts(releases: DataFrame) -> DataFrame:
    return value_release_counts(releases, GENRE, "genre")


def style_value_counts(releases: DataFrame) -> DataFrame:
    return value_release_counts(releases, STYLE, "style")


def company_role_counts(releases: DataFrame) -> DataFrame:
    """Distinct releases per role of a company (pressed by, distributed by, ...)."""
    return value_release_counts(releases, COMPANY_ROLE, "company_role")


def label_artist_counts(releases: DataFrame) -> DataFrame:
    """Per non-'' label id: distinct non-'' credited artist ids and distinct releases.

    Each row pairs its own label ids with its own artist ids, so the fan-out is
    bounded by the row's lists; a row with no artist ids still counts for its
    labels' releases. Both distinct counts are combined map-side, so a label
    on a large share of all releases is merged on every task before the shuffle.
    """
    labelled = unnest_ids(releases, LABEL_ID, "label_id", keep=[RELEASE_ID, ARTIST_ID], drop_empty=True)
    artist_ids = F.filter(id_list(ARTIST_ID), lambda x: x != F.lit(""))
    credited = labelled.select("label_id", RELEASE_ID, F.explode_outer(artist_ids).alias("artist_id"))
    return credited.groupBy("label_id").agg(
        F.count_distinct("artist_id").alias("artists"), F.count_distinct(RELEASE_ID).alias("releases")
    )


def release_master_versions(releases: DataFrame) -> DataFrame:
    """Per non-blank master id: distinct releases and how many of them are flagged as the main release.

    A consistent master has exactly one main release; ``main_releases`` of 0 or
    more than 1 points at a flag to correct. The flag counts when it is the
    text ``true``.
    """
    main = F.when(F.col(MAIN_RELEASE) == F.lit("true"), F.col(RELEASE_ID))
    return filter_not_blank(releases, MASTER_ID).groupBy(MASTER_ID).agg(
        F.count_distinct(RELEASE_ID).alias("releases"), F.count_distinct(main).alias("main_releases")
    )


def extraartist_role_counts(releases: DataFrame) -> DataFrame:
    """Distinct releases per single credited role of the extra artists.

    The role cell lists one value per credit (an array, or plain text), and one
    value may join several roles with commas (``Producer, Vocals``), so every
    value is split at its commas and trimmed of spaces; '' roles are dropped.
    """
    values = unnest_values(releases, EXTRA_ROLE, "_value", keep=[RELEASE_ID])
    roles = explode_rows(values, [RELEASE_ID], F.split(F.col("_value"), ",", -1), "_role")
    trimmed = roles.select(RELEASE_ID, F.trim(F.col("_role")).alias("role")).where(F.col("role") != F.lit(""))
    return group_count_distinct(trimmed, ["role"], RELEASE_ID, "releases")


def normalized_country_counts(releases: DataFrame) -> DataFrame:
    """Distinct releases per country ignoring case and surrounding white space, with raw spellings."""
    folded = F.lower(F.regexp_replace(F.col(COUNTRY), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    rows = releases.select(folded.alias("country"), COUNTRY, RELEASE_ID).where(not_blank("country"))
    return rows.groupBy("country").agg(
        F.count_distinct(RELEASE_ID).alias("releases"), F.count_distinct(COUNTRY).alias("variants")
    )


def _pairs(values: Column, a: str, b: str) -> Column:
    """Every unordered pair of two different list values, smaller value first."""

    def pairs_of(vals: Column) -> Column:
        rest = lambda i: F.slice(vals, i + 2, F.greatest(F.size(vals), F.lit(1)))
        return F.flatten(F.transform(vals, lambda x, i: F.transform(rest(i), lambda y: F.struct(x.alias(a), y.alias(b)))))

    # Bound as the element of a one-element array, the list is parsed once, not once per value.
    return F.transform(F.array(F.array_sort(F.array_distinct(values))), pairs_of)[0]


def style_cooccurrence(releases: DataFrame) -> DataFrame:
    """Distinct releases per pair of different style values listed on the same row."""
    pairs = explode_rows(releases, [RELEASE_ID], _pairs(value_list(STYLE), "style_a", "style_b"), "p")
    flat = pairs.select(RELEASE_ID, "p.style_a", "p.style_b")
    return group_count_distinct(flat, ["style_a", "style_b"], RELEASE_ID, "releases")


def artist_collaborations(releases: DataFrame) -> DataFrame:
    """Distinct releases per pair of different non-'' artist ids credited on the same row."""
    ids = F.filter(id_list(ARTIST_ID), lambda x: x != F.lit(""))
    pairs = explode_rows(releases, [RELEASE_ID], _pairs(ids, "artist_a", "artist_b"), "p")
    flat = pairs.select(RELEASE_ID, "p.artist_a", "p.artist_b")
    return group_count_distinct(flat, ["artist_a", "artist_b"], RELEASE_ID, "releases")


# ------------------------------------------------------------ year-based reports


def _with_full_year(releases: DataFrame) -> DataFrame:
    """Rows whose date text has at least four characters, with their year prefix."""
    return releases.withColumn("year", year_prefix(RELEASED)).where(F.char_length("year") == 4)


def style_counts_by_year(releases: DataFrame) -> DataFrame:
    rows = filter_not_blank(_with_full_year(releases), STYLE)
    return group_count(rows, ["year", STYLE], "cnt")


def style_match_per_year(releases: DataFrame, style: str = "Metal") -> DataFrame:
    rows = _with_full_year(releases.where(matches_target(STYLE, style)))
    return group_count_distinct(rows, ["year"], RELEASE_ID, "releases")


def releases_per_country(releases: DataFrame) -> DataFrame:
    return group_count_distinct(filter_not_blank(releases, COUNTRY), [COUNTRY], RELEASE_ID, "releases")


def artist_year_activity(releases: DataFrame) -> DataFrame:
    """Distinct releases per (credited id, year prefix); null dates form a null year."""
    ids = unnest_ids(
        releases.withColumn("year", year_prefix(RELEASED)), ARTIST_ID, "artist_id", keep=[RELEASE_ID, "year"],
        drop_empty=True,
    )
    return group_count_distinct(ids, ["artist_id", "year"], RELEASE_ID, "releases")


# --------------------------------------------------------- joins to the artists


def top_artist_per_country(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """Per country cell, the artist name on most distinct releases (ties: smaller name).

    The winner is picked with a grouped minimum of (-count, name), which Spark
    aggregates partially on every task, so a country with a huge number of
    artists is never sorted in one task.
    """
    pairs = multivalue_join(
        releases.where(not_blank(COUNTRY)), ARTIST_ID, artists.where(not_blank(ARTIST_NAME)), ARTIST_ID,
        [COUNTRY, RELEASE_ID], [ARTIST_NAME],
    )
    counts = group_count_distinct(pairs, [COUNTRY, ARTIST_NAME], RELEASE_ID, "releases")
    best = counts.groupBy(COUNTRY).agg(
        F.min(F.struct((-F.col("releases")).alias("neg"), F.col(ARTIST_NAME).alias("name"))).alias("best")
    )
    return best.select(COUNTRY, F.col("best.name").alias(ARTIST_NAME), (-F.col("best.neg")).alias("releases"))


def dangling_artist_credits(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """Credited non-'' ids with no artists row, with the distinct releases listing them."""
    ids = unnest_ids(releases, ARTIST_ID, "artist_id", keep=[RELEASE_ID], drop_empty=True)
    known = artists.select(F.col(ARTIST_ID).alias("artist_id"))
    dangling = ids.join(known, "artist_id", "left_anti")
    return group_count_distinct(dangling, ["artist_id"], RELEASE_ID, "releases")


def artists_without_releases(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct (id, name) of artists whose id no release lists as a main artist."""
    credited = unnest_ids(releases, ARTIST_ID, "credited", keep=[]).distinct()
    people = artists.select(ARTIST_ID, ARTIST_NAME).distinct()
    return people.join(credited, people[ARTIST_ID] == credited["credited"], "left_anti")


def credited_name_mismatches(releases: DataFrame, artists: DataFrame) -> DataFrame:
    """Credits whose printed name differs from the artists table's name for that id.

    A release row's credits pair element i of the id and name arrays when both
    are strict arrays of equal length; a plain all-digit id cell pairs with a
    non-array name cell at position 1. Names are compared trimmed; null equals
    only null.
    """
    ids, names = json_elements(ARTIST_ID), json_elements(ARTIST_NAME)
    zipped = F.arrays_zip(ids.alias("id"), names.alias("name"))
    plain = F.array(F.struct(F.col(ARTIST_ID).alias("id"), F.col(ARTIST_NAME).alias("name")))
    credits = (
        F.when(ids.isNotNull() & names.isNotNull() & (F.size(ids) == F.size(names)), zipped)
        .when(F.col(ARTIST_ID).rlike(r"^[0-9]+\z") & ~is_json_array(ARTIST_NAME), plain)
    )
    # An outer explode keeps the optimizer from repeating the two JSON parses in
    # an inferred non-empty filter; the row it adds for no credits has no position.
    listed = releases.select(RELEASE_ID, F.posexplode_outer(credits).alias("pos", "credit"))
    listed = listed.where(F.col("pos").isNotNull())
    exploded = listed.select(
        RELEASE_ID,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("credit.id").alias("artist_id"),
        F.col("credit.name").alias("credited_name"),
    )
    right = artists.select(F.col(ARTIST_ID).alias("artist_id"), F.col(ARTIST_NAME).alias("artist_name"))
    joined = exploded.join(right, "artist_id")
    return joined.where(~_trimmed("credited_name").eqNullSafe(_trimmed("artist_name"))).select(
        RELEASE_ID, "position", "artist_id", "credited_name", "artist_name"
    )


def _trimmed(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")


def longest_releases(releases: DataFrame, k: int = 10) -> DataFrame:
    """The k releases with the most tracks (largest count over a release's rows)."""
    per_release = releases.groupBy(RELEASE_ID).agg(F.max(element_count(DURATIONS)).alias("track_count"))
    return per_release.orderBy(F.col("track_count").desc(), F.col(RELEASE_ID).asc()).limit(k)


# ------------------------------------------------------------------ runners


def run_releases_with_style(spark: SparkSession, data_dir: str, style: str = "Metal") -> DataFrame:
    return releases_matching(read_releases(spark, data_dir), STYLE, style)


def run_releases_by_artist_name(spark: SparkSession, data_dir: str, name: str = "Various") -> DataFrame:
    return releases_matching(read_releases(spark, data_dir), ARTIST_NAME, name)


def run_releases_in_country(spark: SparkSession, data_dir: str, country: str = "Greece") -> DataFrame:
    return releases_matching(read_releases(spark, data_dir), COUNTRY, country)


def run_release_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_track_counts(read_releases(spark, data_dir))


def run_release_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_artist_credits(read_releases(spark, data_dir))


def run_artist_group_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_group_memberships(read_artists(spark, data_dir))


def run_release_artist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_artist_pairs(read_releases(spark, data_dir), read_artists(spark, data_dir))


def run_artist_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_release_counts(read_releases(spark, data_dir))


def run_label_release_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_release_counts(read_releases(spark, data_dir))


def run_genre_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_value_counts(read_releases(spark, data_dir))


def run_style_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return style_value_counts(read_releases(spark, data_dir))


def run_company_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_role_counts(read_releases(spark, data_dir))


def run_label_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_artist_counts(read_releases(spark, data_dir))


def run_release_master_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_master_versions(read_releases(spark, data_dir))


def run_extraartist_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraartist_role_counts(read_releases(spark, data_dir))


def run_normalized_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_country_counts(read_releases(spark, data_dir))


def run_style_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return style_cooccurrence(read_releases(spark, data_dir))


def run_artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_collaborations(read_releases(spark, data_dir))


def run_style_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return style_counts_by_year(read_releases(spark, data_dir))


def run_style_match_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return style_match_per_year(read_releases(spark, data_dir))


def run_releases_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return releases_per_country(read_releases(spark, data_dir))


def run_artist_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_year_activity(read_releases(spark, data_dir))


def run_top_artist_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artist_per_country(read_releases(spark, data_dir), read_artists(spark, data_dir))


def run_dangling_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_artist_credits(read_releases(spark, data_dir), read_artists(spark, data_dir))


def run_artists_without_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return artists_without_releases(read_releases(spark, data_dir), read_artists(spark, data_dir))


def run_credited_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return credited_name_mismatches(read_releases(spark, data_dir), read_artists(spark, data_dir))


def run_longest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_releases(read_releases(spark, data_dir))


# ---------------------------------------------------------- independent DuckDB SQL


def _matching_sql(column: str, target: str) -> str:
    return f"SELECT {RELEASE_ID}, {column} FROM releases WHERE {rs.matches(column, target)}"


def _ids_sql(table: str, column: str, keep: str, id_name: str) -> str:
    return f"(SELECT {keep}, unnest({rs.id_list(column)}) AS {id_name} FROM {table})"


def _id_counts_sql(column: str, id_name: str) -> str:
    return (
        f"SELECT {id_name}, count(DISTINCT {RELEASE_ID}) AS releases "
        f"FROM {_ids_sql('releases', column, RELEASE_ID, id_name)} WHERE {id_name} <> '' GROUP BY 1"
    )


def _value_counts_sql(column: str, name: str) -> str:
    return (
        f"SELECT {name}, count(DISTINCT {RELEASE_ID}) AS releases FROM "
        f"(SELECT {RELEASE_ID}, unnest({rs.value_list(column)}) AS {name} FROM releases) GROUP BY 1"
    )


RELEASES_WITH_METAL_SQL = _matching_sql(STYLE, "Metal")
RELEASES_BY_VARIOUS_SQL = _matching_sql(ARTIST_NAME, "Various")
RELEASES_IN_GREECE_SQL = _matching_sql(COUNTRY, "Greece")
RELEASE_TRACK_COUNTS_SQL = f"SELECT {RELEASE_ID}, {rs.element_count(DURATIONS)} AS track_count FROM releases"
RELEASE_ARTIST_CREDITS_SQL = f"SELECT * FROM {_ids_sql('releases', ARTIST_ID, RELEASE_ID, 'artist_id')}"
ARTIST_GROUP_MEMBERSHIPS_SQL = (
    f"SELECT * FROM {_ids_sql('artists', GROUPS, f'{ARTIST_ID}, {ARTIST_NAME}', 'group_id')}"
)
RELEASE_ARTIST_PAIRS_SQL = (
    f"SELECT r.{RELEASE_ID}, r.artist_id, a.{ARTIST_NAME} FROM "
    f"{_ids_sql('releases', ARTIST_ID, RELEASE_ID, 'artist_id')} r JOIN artists a ON r.artist_id = a.{ARTIST_ID}"
)
ARTIST_RELEASE_COUNTS_SQL = _id_counts_sql(ARTIST_ID, "artist_id")
LABEL_RELEASE_COUNTS_SQL = _id_counts_sql(LABEL_ID, "label_id")
LABEL_ARTIST_COUNTS_SQL = (
    f"WITH l AS (SELECT * FROM {_ids_sql('releases', LABEL_ID, f'{RELEASE_ID}, {ARTIST_ID}', 'label_id')} "
    "WHERE label_id <> ''), "
    f"a AS (SELECT label_id, unnest({rs.id_list(ARTIST_ID)}) AS artist_id FROM l) "
    f"SELECT r.label_id, coalesce(c.artists, 0) AS artists, r.releases FROM "
    f"(SELECT label_id, count(DISTINCT {RELEASE_ID}) AS releases FROM l GROUP BY 1) r LEFT JOIN "
    "(SELECT label_id, count(DISTINCT artist_id) AS artists FROM a WHERE artist_id <> '' GROUP BY 1) c "
    "ON r.label_id = c.label_id"
)
RELEASE_MASTER_VERSIONS_SQL = (
    f"SELECT {MASTER_ID}, count(DISTINCT {RELEASE_ID}) AS releases, "
    f"count(DISTINCT CASE WHEN {MAIN_RELEASE} = 'true' THEN {RELEASE_ID} END) AS main_releases FROM releases "
    f"WHERE {MASTER_ID} IS NOT NULL AND {MASTER_ID} <> '' GROUP BY 1"
)
EXTRAARTIST_ROLE_COUNTS_SQL = (
    f"SELECT role, count(DISTINCT {RELEASE_ID}) AS releases FROM "
    f"(SELECT {RELEASE_ID}, unnest(list_transform(string_split(v, ','), lambda x: trim(x))) AS role FROM "
    f"(SELECT {RELEASE_ID}, unnest({rs.value_list(EXTRA_ROLE)}) AS v FROM releases)) WHERE role <> '' GROUP BY 1"
)
GENRE_VALUE_COUNTS_SQL = _value_counts_sql(GENRE, "genre")
COMPANY_ROLE_COUNTS_SQL = _value_counts_sql(COMPANY_ROLE, "company_role")
STYLE_VALUE_COUNTS_SQL = _value_counts_sql(STYLE, "style")
NORMALIZED_COUNTRY_COUNTS_SQL = (
    f"SELECT country, count(DISTINCT {RELEASE_ID}) AS releases, count(DISTINCT {COUNTRY}) AS variants FROM "
    f"(SELECT lower(trim({COUNTRY}, ' \t\r\n')) AS country, {COUNTRY}, {RELEASE_ID} FROM releases) "
    "WHERE country IS NOT NULL AND country <> '' GROUP BY 1"
)
STYLE_COOCCURRENCE_SQL = (
    f"WITH v AS (SELECT {RELEASE_ID}, list_distinct({rs.value_list(STYLE)}) AS vals FROM releases), "
    f"e AS (SELECT {RELEASE_ID}, unnest(vals) AS s, vals FROM v) "
    f"SELECT s AS style_a, t AS style_b, count(DISTINCT {RELEASE_ID}) AS releases FROM "
    f"(SELECT {RELEASE_ID}, s, unnest(vals) AS t FROM e) WHERE s < t GROUP BY 1, 2"
)
ARTIST_COLLABORATIONS_SQL = (
    f"WITH v AS (SELECT {RELEASE_ID}, list_distinct(list_filter({rs.id_list(ARTIST_ID)}, lambda x: x <> '')) AS vals "
    f"FROM releases), e AS (SELECT {RELEASE_ID}, unnest(vals) AS s, vals FROM v) "
    f"SELECT s AS artist_a, t AS artist_b, count(DISTINCT {RELEASE_ID}) AS releases FROM "
    f"(SELECT {RELEASE_ID}, s, unnest(vals) AS t FROM e) WHERE s < t GROUP BY 1, 2"
)
STYLE_COUNTS_BY_YEAR_SQL = (
    f"SELECT substring({RELEASED}, 1, 4) AS year, {STYLE}, count(*) AS cnt FROM releases "
    f"WHERE length(substring({RELEASED}, 1, 4)) = 4 AND {STYLE} IS NOT NULL AND {STYLE} <> '' GROUP BY 1, 2"
)
METAL_PER_YEAR_SQL = (
    f"SELECT substring({RELEASED}, 1, 4) AS year, count(DISTINCT {RELEASE_ID}) AS releases FROM releases "
    f"WHERE length(substring({RELEASED}, 1, 4)) = 4 AND {rs.matches(STYLE, 'Metal')} GROUP BY 1"
)
RELEASES_PER_COUNTRY_SQL = (
    f"SELECT {COUNTRY}, count(DISTINCT {RELEASE_ID}) AS releases FROM releases "
    f"WHERE {COUNTRY} IS NOT NULL AND {COUNTRY} <> '' GROUP BY 1"
)
ARTIST_YEAR_ACTIVITY_SQL = (
    f"SELECT artist_id, year, count(DISTINCT {RELEASE_ID}) AS releases FROM "
    f"(SELECT {RELEASE_ID}, substring({RELEASED}, 1, 4) AS year, unnest({rs.id_list(ARTIST_ID)}) AS artist_id "
    "FROM releases) WHERE artist_id <> '' GROUP BY 1, 2"
)
TOP_ARTIST_PER_COUNTRY_SQL = (
    f"WITH c AS (SELECT r.{COUNTRY}, a.{ARTIST_NAME}, count(DISTINCT r.{RELEASE_ID}) AS releases FROM "
    f"{_ids_sql('releases', ARTIST_ID, f'{RELEASE_ID}, {COUNTRY}', 'artist_id')} r "
    f"JOIN artists a ON r.artist_id = a.{ARTIST_ID} WHERE r.{COUNTRY} <> '' AND a.{ARTIST_NAME} <> '' "
    "GROUP BY 1, 2) "
    f"SELECT {COUNTRY}, {ARTIST_NAME}, releases FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY {COUNTRY} ORDER BY releases DESC, {ARTIST_NAME}) AS rn FROM c) "
    "WHERE rn = 1"
)
DANGLING_ARTIST_CREDITS_SQL = (
    f"SELECT artist_id, count(DISTINCT {RELEASE_ID}) AS releases FROM "
    f"{_ids_sql('releases', ARTIST_ID, RELEASE_ID, 'artist_id')} r WHERE artist_id <> '' "
    f"AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.{ARTIST_ID} = r.artist_id) GROUP BY 1"
)
ARTISTS_WITHOUT_RELEASES_SQL = (
    f"SELECT DISTINCT {ARTIST_ID}, {ARTIST_NAME} FROM artists a WHERE NOT EXISTS (SELECT 1 FROM "
    f"{_ids_sql('releases', ARTIST_ID, RELEASE_ID, 'cid')} r WHERE r.cid = a.{ARTIST_ID})"
)
LONGEST_RELEASES_SQL = (
    f"SELECT {RELEASE_ID}, max({rs.element_count(DURATIONS)}) AS track_count FROM releases GROUP BY 1 "
    f"ORDER BY 2 DESC, 1 ASC LIMIT 10"
)
