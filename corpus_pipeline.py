"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps
with their columns unchanged; the last one returns token ids. ``run`` writes
every stage's result as Parquet, so a stage starts from files and a lost
executor repeats at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import mixing, near_text, piece_tokens, text_quality, toxicity
from cratedig.sources.kept import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels scores below 0.5."""
    lexicon = toxicity.learn_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(F.col("text"), lexicon) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return text_quality.keep_good_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    rows = _keyed(spark, docs)
    groups = near_text.near_duplicates(spark, rows.select(F.col("key").alias("doc_id"), "row.text"))
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    chosen = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    return rows.join(chosen, "key", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have flattened shares of the tokens; it repeats documents of rare ones."""
    rows = _keyed(spark, docs)
    mixed = mixing.mix(spark, rows.select(F.col("key").alias("doc_id"), "row.text", "row.lang", "row.source"))
    weighted = rows.join(mixed.select(F.col("doc_id").alias("key"), "weight"), "key")
    # Drawn by content, as keys depend on how the table is stored.
    copies = mixing.copies(F.col("weight"), "row.doc_id", "row.text").cast("int")
    return weighted.withColumn("copy", F.explode(F.array_repeat(F.lit(True), copies))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids per document, closed by an end id, and the text decoded from them."""
    return piece_tokens.encode_documents(docs, piece_tokens.default_model())


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document as a ``row`` with a ``key`` of its own, since ids may be null or repeated.

    The table is written, so a row has the same key whenever it is read.
    """
    return keep(spark, docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
