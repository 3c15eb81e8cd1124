"""DuckDB SQL fragments that state the multi-valued cell rules independently.

Each report's independent DuckDB SQL (used by the tests to check the Spark plans) is
assembled from these fragments; they follow the same rules as
``cratedig.functions.multivalue`` but through DuckDB's JSON functions.
"""


def is_array(c: str) -> str:
    return f"(CASE WHEN {c} IS NOT NULL AND json_valid({c}) THEN json_type({c}) = 'ARRAY' ELSE false END)"


def elements(c: str) -> str:
    return f"(CASE WHEN {is_array(c)} THEN json_extract_string({c}, '$[*]') END)"


def matches(c: str, target: str) -> str:
    t = target.replace("'", "''")
    return (
        f"(CASE WHEN {c} IS NULL THEN false "
        f"WHEN {is_array(c)} THEN coalesce(list_contains({elements(c)}, '{t}'), false) "
        f"ELSE contains(lower({c}), lower('{t}')) END)"
    )


def element_count(c: str) -> str:
    return f"CAST(coalesce(CASE WHEN {is_array(c)} THEN json_array_length({c}) END, 0) AS INTEGER)"


def flat_ids(c: str) -> str:
    return (
        f"(CASE WHEN {is_array(c)} AND json_array_length({c}) > 0 "
        f"THEN array_to_string(list_transform({elements(c)}, lambda x: coalesce(x, 'None')), ',') "
        f"ELSE {c} END)"
    )


def id_list(c: str) -> str:
    return f"string_split({flat_ids(c)}, ',')"


def year_prefix(c: str) -> str:
    return f"substring({c}, 1, 4)"


def value_list(c: str) -> str:
    scalars = (
        f"list_transform(list_filter(json_extract({c}, '$[*]'), "
        "lambda x: json_type(x) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')), "
        "lambda x: json_extract_string(x, '$'))"
    )
    return (
        f"list_filter(CASE WHEN {is_array(c)} THEN {scalars} ELSE [{c}] END, "
        "lambda x: x IS NOT NULL AND x <> '')"
    )
