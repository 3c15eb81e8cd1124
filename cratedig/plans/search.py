"""Finding releases by words, from a stored word index.

The index holds one row per (word, release id), sorted by word over all files.
A search asks for a few words, so Parquet's statistics skip nearly all row
groups. Rows are dealt to files by ranges of word and id together: a word that
a third of all releases have fills many files rather than one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.multivalue import value_list
from cratedig.operators.multivalue import explode_rows
from cratedig.schemas import ARTIST_NAME, RELEASE_ID
from cratedig.session import new_work_dir
from cratedig.sources.tables import read_releases

SEARCHED_COLUMNS = ["releases_release_title", ARTIST_NAME, "release_labels_label_name", "tracklist_track_title"]
WORD = r"[\p{L}\p{M}\p{Nd}]+"
DEFAULT_SEARCH = "Zoë golden"

# Small row groups, so that a search reads little besides its own words.
ROW_GROUP_BYTES = 8 * 1024 * 1024


@dataclass
class WordIndex:
    """A stored index: (word, release id) rows, and the number of indexed releases."""

    words: DataFrame
    releases: int


def words_of(text: Column) -> Column:
    """The longest runs of letters, combining marks and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def store_word_index(releases: DataFrame, path: str) -> None:
    """Write the word index of ``releases`` to the new folder ``path``.

    Array cells give the words of each string or number by itself; other cells
    are read as they stand. Rows without a release id are left out.
    """
    known = releases.where(F.col(RELEASE_ID).isNotNull())
    texts = F.flatten(F.array(*[F.coalesce(value_list(c), F.array().cast("array<string>")) for c in SEARCHED_COLUMNS]))
    words = F.array_distinct(F.flatten(F.transform(texts, words_of)))
    index = explode_rows(known, [RELEASE_ID], words, "word").distinct()
    placed = index.repartitionByRange("word", RELEASE_ID).sortWithinPartitions("word", RELEASE_ID)
    placed.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/words")
    known.agg(F.count_distinct(RELEASE_ID).alias("releases")).write.parquet(f"{path}/size")


def open_word_index(spark: SparkSession, path: str) -> WordIndex:
    return WordIndex(spark.read.parquet(f"{path}/words"), spark.read.parquet(f"{path}/size").collect()[0][0])


def search_releases(index: WordIndex, text: str) -> DataFrame:
    """Releases with at least one word of ``text``, scored by how rare their words are.

    The score is the sum of ln(all releases / releases with the word) over the
    words found. A text without words finds nothing.
    """
    spark = index.words.sparkSession
    wanted = spark.range(1).select(F.array_distinct(words_of(F.lit(text)))).collect()[0][0]
    hits = index.words.where(F.col("word").isin(wanted))
    rarity = hits.groupBy("word").agg(F.log(F.lit(float(index.releases)) / F.count("*")).alias("rarity"))
    return hits.join(F.broadcast(rarity), "word").groupBy(RELEASE_ID).agg(
        F.count("*").alias("words_found"), F.sum("rarity").alias("score")
    )


def run_search_releases(spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    """Store the word index of the releases table and answer one search from it."""
    path = new_work_dir(spark, "release-words")
    store_word_index(read_releases(spark, data_dir), path)
    return search_releases(open_word_index(spark, path), text)
