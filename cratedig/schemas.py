"""Declared column layouts of the catalogue tables.

Every catalogue column is a nullable string, exactly as the CSV export delivers
it. Column order matters for headerless CSV and for the export parser, which
assigns fields by position.
"""

from pyspark.sql import types as T

# The 50 release columns, in the export's fixed order.
RELEASE_COLUMNS = [
    "artists_artist_anv", "artists_artist_id", "artists_artist_join", "artists_artist_name",
    "companies_company_catno", "companies_company_entity_type", "companies_company_entity_type_name",
    "companies_company_id", "companies_company_name", "companies_company_resource_url",
    "extraartists_artist_anv", "extraartists_artist_id", "extraartists_artist_name",
    "extraartists_artist_role", "extraartists_artist_tracks",
    "format_descriptions_description", "release_formats_format_name", "release_formats_format_qty",
    "release_formats_format_text",
    "release_genres_genre",
    "release_identifiers_identifier_description", "release_identifiers_identifier_type",
    "release_identifiers_identifier_value",
    "release_labels_label_catno", "release_labels_label_id", "release_labels_label_name",
    "release_series_series_catno", "release_series_series_id", "release_series_series_name",
    "release_styles_style",
    "release_videos_video_duration", "release_videos_video_embed", "release_videos_video_src",
    "releases_release_country", "releases_release_data_quality", "releases_release_id",
    "releases_release_master_id", "releases_release_master_id_is_main_release",
    "releases_release_notes", "releases_release_released", "releases_release_status",
    "releases_release_title",
    "sub_tracks_track_duration", "sub_tracks_track_position", "sub_tracks_track_title",
    "tracklist_track_duration", "tracklist_track_position", "tracklist_track_title",
    "videos_video_description", "videos_video_title",
]

# The 13 artist columns, in the export's fixed order.
ARTIST_COLUMNS = [
    "artist_aliases_name", "artist_aliases_name_id", "artist_groups_name", "artist_groups_name_id",
    "artist_members_name", "artist_members_name_id", "artist_namevariations_name", "artist_urls_url",
    "artists_artist_data_quality", "artists_artist_id", "artists_artist_name",
    "artists_artist_profile", "artists_artist_realname",
]

# Columns the reports read, by role.
RELEASE_ID = "releases_release_id"
ARTIST_ID = "artists_artist_id"
ARTIST_NAME = "artists_artist_name"
FORMAT = "release_formats_format_name"
FORMAT_QTY = "release_formats_format_qty"
GENRE = "release_genres_genre"
STYLE = "release_styles_style"
COUNTRY = "releases_release_country"
RELEASED = "releases_release_released"
DURATIONS = "tracklist_track_duration"
POSITIONS = "tracklist_track_position"
TRACK_TITLES = "tracklist_track_title"
STATUS = "releases_release_status"
LABEL_ID = "release_labels_label_id"
LABEL_CATNO = "release_labels_label_catno"
COMPANY_ROLE = "companies_company_entity_type_name"
MASTER_ID = "releases_release_master_id"
MAIN_RELEASE = "releases_release_master_id_is_main_release"
EXTRA_ID = "extraartists_artist_id"
EXTRA_ROLE = "extraartists_artist_role"
GROUPS = "artist_groups_name_id"
MEMBERS = "artist_members_name_id"
ALIASES = "artist_aliases_name_id"


def string_schema(columns):
    """A StructType of nullable string fields, one per column name."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RELEASE_SCHEMA = string_schema(RELEASE_COLUMNS)
ARTIST_SCHEMA = string_schema(ARTIST_COLUMNS)
