"""Quality rules for texts, compiled from a threshold table into one Spark projection.

Everything is a built-in expression: no user function runs, and a text is
split into words once. Each rule compares a measure of the text with a lower
and an upper bound; a text is kept if no rule rejects it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW_WORDS = 8

# Frequent function words by language code.
STOP_WORDS = {
    "en": "the of and to in a is that it for was as on be with by an are this from at or not".split(),
    "de": "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "fr": "de la le les et un une du en que qui dans pour est par sur au pas plus".split(),
    "es": "el los las y por con no su para se lo como más del al una".split(),
}
ALL_STOP_WORDS = sorted(set().union(*STOP_WORDS.values()))


class Rule(NamedTuple):
    """Bounds that a measure must keep to; None leaves that side open."""

    measure: str
    least: float | None
    most: float | None


# A text that breaks one of the base rules is junk by its length or repetition alone.
BASE_RULES = (
    Rule("n_words", 20, None),
    Rule("repeated_word_percent", None, 30),
)
RULES = (
    Rule("mean_word_chars", 2, 12),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.01, None),
    Rule("duplicate_line_share", None, 0.5),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more.

    Hashes of single words are combined to hashes of two, four and eight
    consecutive ones, so each window costs a few steps whatever its length.
    """

    def paired(hashes: Column, step: int) -> Column:
        count = F.greatest(F.size(hashes) - step, F.lit(0))
        return F.transform(F.slice(hashes, F.lit(1), count), lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def covered(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return let(F.sort_array(placed), lambda byhash: let(
            F.array_sort(F.transform(
                F.filter(byhash, lambda w, i: (F.get(byhash, i - 1)["hash"] == w["hash"]) | (F.get(byhash, i + 1)["hash"] == w["hash"])),
                lambda w: w["at"],
            )),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
                F.lit(0).cast("bigint"), lambda total, n: total + n,
            ),
        ))

    ones = F.transform(words, lambda w: F.xxhash64(w))
    return let(ones, lambda h1: let(paired(h1, 1), lambda h2: let(paired(h2, 2), lambda h4: let(
        paired(h4, 4),
        lambda h8: F.when(F.size(F.array_distinct(h8)) == F.size(h8), F.lit(0).cast("bigint")).otherwise(covered(h8)),
    ))))


def text_measures(text: Column, lang: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty.

    n_words, word_chars (code points inside words), n_symbols, n_lines (with a
    word), n_dup_lines (equal to an earlier one), n_repeat_words, n_stop_words
    (null unless the language, such as en or en-US, has a list of them).
    """
    text = F.coalesce(text, F.lit(""))
    listed = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0)).isin(list(STOP_WORDS))

    def measured(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
        return let(lines, lambda held: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            F.size(held).cast("bigint").alias("n_lines"),
            (F.size(held) - F.size(F.array_distinct(held))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.when(listed, F.size(F.filter(words, lambda w: F.lower(w).isin(ALL_STOP_WORDS))).cast("bigint")).alias("n_stop_words"),
        ))

    return let(F.array_remove(F.split(text, SPACES), ""), measured)


# What the rules measure, from the counts of a text.
MEASURES = {
    "n_words": lambda m: m["n_words"],
    "repeated_word_percent": lambda m: F.try_divide(100 * m["n_repeat_words"], m["n_words"]),
    "mean_word_chars": lambda m: F.try_divide(m["word_chars"], m["n_words"]),
    "symbols_per_word": lambda m: F.try_divide(m["n_symbols"], m["n_words"]),
    "stop_word_share": lambda m: F.try_divide(m["n_stop_words"], m["n_words"]),
    "duplicate_line_share": lambda m: F.try_divide(m["n_dup_lines"], m["n_lines"]),
}


def breaks(rules: tuple[Rule, ...], measures: Column) -> Column:
    """Whether a text with these counts breaks any of the rules. An undefined ratio breaks none."""

    def broken(rule: Rule) -> Column:
        value = MEASURES[rule.measure](measures)
        sides = [value < rule.least] if rule.least is not None else []
        sides += [value > rule.most] if rule.most is not None else []
        return F.coalesce(reduce(Column.__or__, sides), F.lit(False))

    return reduce(Column.__or__, map(broken, rules))


def _measured(docs: DataFrame) -> Column:
    return text_measures(F.col("text"), F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string"))


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict per document; rows are judged one by one by text and lang, other columns are ignored.

    A null, empty or blank text has no word and fails the base rules. Stop
    words count only for texts whose language is given and has a list.
    """
    measured = docs.select("doc_id", _measured(docs).alias("m"))
    failed = breaks(BASE_RULES, F.col("m"))
    return measured.select(
        "doc_id",
        *(f"m.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & ~breaks(rules, F.col("m"))).alias("kept"),
        "m.n_lines",
        "m.n_stop_words",
    )


def keep_good_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, unchanged."""
    verdict = let(_measured(docs), lambda m: ~breaks((*BASE_RULES, *rules), m))
    return docs.where(verdict)


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
