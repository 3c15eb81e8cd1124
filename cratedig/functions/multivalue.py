"""Expressions over multi-valued cells.

A catalogue cell holds either a JSON array (``["Rock","Pop"]``, ``[10,20]``) or
plain text (``Rock``, ``3:45``). A cell counts as an array only when the whole
cell is one valid, strict JSON array: single-quoted pseudo-arrays, truncated
arrays and arrays followed by other text are plain text.

All expressions are built from JVM functions, so they stay inside whole-stage
code generation; there is no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is only parsed when it looks like one array: optional JSON white
# space, '[', anything, ']', optional JSON white space.
_ARRAY_SHAPE = r"(?s)^[ \t\n\r]*\[.*\][ \t\n\r]*$"

# The strict parser stops after the first complete JSON value and ignores what
# follows. Appending a second element that the cell cannot produce by itself
# and checking that exactly these two elements come back (the sentinel is
# element 1 and there is no element 2) proves that the cell ends where its
# first JSON value ends.
_SENTINEL = "\u0001cratedig-end\u0001"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _single_json_value(c: Column) -> Column:
    """True when the whole cell, JSON white space aside, is one strict JSON value, else false."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"\\u0001cratedig-end\\u0001"]')))
    one_value = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.coalesce(one_value, F.lit(False))


def is_json_array(c) -> Column:
    """True when the cell is one valid strict JSON array, else false (never null).

    Only cells shaped like an array are parsed; the parse sits inside the
    conditional branch so the other cells (plain names, ids, durations) skip it.
    A cell that starts with '[' and is one JSON value is necessarily an array.
    """
    c = _as_col(c)
    return F.coalesce(F.when(c.rlike(_ARRAY_SHAPE), _single_json_value(c)), F.lit(False))


# A number outside strings, with everything since the number before it.
_NUMBER = r'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'


def _element_texts(c: Column) -> Column:
    """The elements of an array cell as text. Numbers are quoted before parsing, which would turn 1.10 into 1.1."""
    quoted = F.when(c.rlike("[0-9][.eE]"), F.regexp_replace(c, _NUMBER, '$1"$2"')).otherwise(c)
    return F.from_json(quoted, "array<string>")


def json_elements(c) -> Column:
    """The top-level elements of a strict JSON array cell as text, else null.

    Strings give their value, numbers their text as written, nested arrays and objects
    their JSON text, and a JSON null element gives a null element.
    """
    c = _as_col(c)
    return F.when(is_json_array(c), _element_texts(c))


def paired_elements(a, b, plain: Column) -> Column:
    """The values of two cells side by side, as an array of structs (a, b).

    Two arrays of equal length pair up element by element. Where ``plain``
    holds and the cells are not two arrays, they are one pair as they stand.
    All other cells give null.
    """
    a, b = _as_col(a), _as_col(b)
    of_a, of_b = json_elements(a), json_elements(b)
    both = of_a.isNotNull() & of_b.isNotNull()
    return F.when(both & (F.size(of_a) == F.size(of_b)), F.arrays_zip(of_a.alias("a"), of_b.alias("b"))).when(
        ~both & plain, F.array(F.struct(a.alias("a"), b.alias("b")))
    )


def matches_target(c, target: str) -> Column:
    """Whether a multi-valued cell matches a target value.

    Null never matches. An array cell matches when a top-level element equals the
    target exactly (case and spaces count); any other cell matches when it
    contains the target ignoring case. So ``Metal`` matches ``heavy METAL`` and
    ``["Metal","Punk"]`` but not ``["Heavy Metal"]``.
    """
    if target is None:
        raise ValueError("the match target must not be null")
    c = _as_col(c)
    elems = json_elements(c)
    in_array = F.coalesce(F.array_contains(elems, F.lit(target)), F.lit(False))
    in_text = F.lower(c).contains(target.lower())
    return (
        F.when(c.isNull(), F.lit(False))
        .when(elems.isNotNull(), in_array)
        .otherwise(F.coalesce(in_text, F.lit(False)))
    )


def element_count(c) -> Column:
    """Number of top-level elements of a strict JSON array cell; 0 for anything else."""
    return F.coalesce(F.size(json_elements(c)), F.lit(0)).cast("int")


def flat_ids(c) -> Column:
    """The id text of a multi-valued id cell.

    A non-empty array gives its elements joined by commas (a JSON null element
    becomes ``None``); any other cell, ``[]`` included, is kept as written.
    """
    c = _as_col(c)
    elems = json_elements(c)
    return F.when(F.size(elems) > 0, F.array_join(elems, ",", "None")).otherwise(c)


def id_list(c) -> Column:
    """The ids of a cell: its id text split at every comma, untrimmed.

    Null gives null (so exploding it gives no rows); ``''`` gives one id ``''``;
    ``[]`` gives the id ``[]``; ``12, 34`` gives ``12`` and `` 34``.
    """
    return F.split(flat_ids(c), ",", -1)


def value_list(c) -> Column:
    """The single values of a cell, for counting values rather than whole cells.

    An array cell gives its top-level string and number elements; any other cell
    gives itself. Null, ``''`` and ``''`` elements give no values.
    """
    c = _as_col(c)
    return F.filter(scalar_values(c), lambda v: v.isNotNull() & (v != F.lit("")))


def scalar_values(c) -> Column:
    """An array cell's elements in order, null for those that are no string or number; another cell is its own value."""
    c = _as_col(c)
    return F.when(is_json_array(c), _scalar_elements(c)).otherwise(F.array(c))


def _scalar_elements(c: Column) -> Column:
    kinds = F.transform(
        F.try_variant_get(F.try_parse_json(c), "$", "array<variant>"),
        lambda e: F.schema_of_variant(e),
    )
    scalar = lambda kind: (kind == "STRING") | kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return F.zip_with(_element_texts(c), kinds, lambda text, kind: F.when(scalar(kind), text))


def looks_like_broken_array(c) -> Column:
    """A cell that starts with '[' after white space but is not one valid strict JSON value."""
    c = _as_col(c)
    starts = F.regexp_replace(c, r"^\s+", "").startswith("[")
    return F.coalesce(F.when(starts, ~_single_json_value(c)), F.lit(False))


def is_json_value(c) -> Column:
    """True when the whole cell, white space aside, is one valid strict JSON value."""
    return _single_json_value(_as_col(c))
