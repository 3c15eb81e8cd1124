"""Partial release dates, year prefixes and track durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratedig.functions.multivalue import json_elements

_DATE_FORMS = r"^([0-9]{4})(?:([-/])([0-9]{2})\2([0-9]{2}))?\z"


def year_prefix(c) -> Column:
    """The first four characters of the date text, unchecked ('Unknown' gives 'Unkn')."""
    return F.substring(c, 1, 4)


def strip_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, carriage returns, newlines)."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def date_parts(c) -> tuple[Column, Column, Column]:
    """Year, month and day numbers of a partial date: yyyy, yyyy-MM-dd or yyyy/MM/dd.

    Surrounding white space is ignored; any other text gives three nulls. Year 0
    is unknown, month 00 is unknown, and a day is kept only when it exists in
    that month of that year (Gregorian calendar, leap years counted).
    """
    text = strip_space(F.col(c) if isinstance(c, str) else c)
    ok = text.rlike(_DATE_FORMS)
    y = F.when(ok, F.regexp_extract(text, _DATE_FORMS, 1).cast("int"))
    year = F.when(y > 0, y)
    m = F.when(ok & (F.regexp_extract(text, _DATE_FORMS, 3) != ""), F.regexp_extract(text, _DATE_FORMS, 3).cast("int"))
    month = F.when(year.isNotNull() & (m >= 1) & (m <= 12), m)
    d = F.when(ok & (F.regexp_extract(text, _DATE_FORMS, 4) != ""), F.regexp_extract(text, _DATE_FORMS, 4).cast("int"))
    last = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    day = F.when(month.isNotNull() & (d >= 1) & (d <= last), d)
    return year.cast("int"), month.cast("int"), day.cast("int")


def track_seconds(e: Column) -> Column:
    """Seconds of one track duration, m:ss or h:mm:ss after trimming spaces, else null."""
    t = F.trim(e)
    parts = F.split(t, ":")
    short = t.rlike(r"^[0-9]+:[0-5][0-9]\z")
    long = t.rlike(r"^[0-9]+:[0-5][0-9]:[0-5][0-9]\z")
    return (
        F.when(short, parts[0].try_cast("bigint") * 60 + parts[1].cast("bigint"))
        .when(long, parts[0].try_cast("bigint") * 3600 + parts[1].cast("bigint") * 60 + parts[2].cast("bigint"))
    )


def duration_summary(c) -> tuple[Column, Column, Column]:
    """(tracks, timed tracks, total seconds) of a track-duration list cell."""
    elems = json_elements(c)
    secs = F.transform(elems, track_seconds)
    tracks = F.coalesce(F.size(elems), F.lit(0)).cast("int")
    timed = F.coalesce(F.size(F.filter(secs, lambda s: s.isNotNull())), F.lit(0)).cast("int")
    total = F.coalesce(
        F.aggregate(secs, F.lit(0).cast("bigint"), lambda acc, s: acc + F.coalesce(s, F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"),
    )
    return tracks, timed, total
