"""Mixing documents so that sources, languages and topics get target shares of all tokens.

The tokens of every (source, language, topic) cell are summed up, and the cell
weights are raked: scaled to the target shares of one property after another
until all three hold (iterative proportional fitting). A document of weight 2.3
then enters the sample twice, and a third time with a probability of 0.3.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.sources.kept import keep

PROPERTIES = ("source", "lang", "topic")

TOPICS = 8
# Rounds in which first cluster centres are drawn, so that rare kinds of texts are found beside very many equal ones.
INIT_ROUNDS = 5
TOPIC_FEATURES = 512

# Targets are the present shares to this power: below 1, large classes give way to small ones.
FLATTEN = 0.8
TOLERANCE = 1e-9
MAX_ROUNDS = 1_000


def with_topics(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, source, lang, tokens, topic) with a topic from clusters of their words.

    The clusters are fitted on all documents with a word. If these have no more
    than ``TOPICS`` different sets of features, each is a topic. Tokens are
    counted as words. A null text has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), "")
    text = docs.select("doc_id", "source", "lang", words.alias("words"))
    counted = Pipeline(stages=[
        HashingTF(numFeatures=TOPIC_FEATURES, inputCol="words", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="features"),
    ]).fit(text).transform(text)
    described = keep(
        docs.sparkSession,
        counted.select("doc_id", "source", "lang", F.size("words").cast("bigint").alias("tokens"), "features"),
        "text-features",
    )
    worded = described.where("tokens > 0")
    kind = F.xxhash64("features")
    kinds = [r.kind for r in worded.select(kind.alias("kind")).distinct().limit(TOPICS + 1).collect()]
    if len(kinds) <= TOPICS:
        number = F.array_position(F.lit(sorted(kinds)).cast("array<bigint>"), kind)
        return described.withColumn("topic", number.cast("string")).drop("features")
    model = KMeans(k=TOPICS, seed=1, maxIter=10, initSteps=INIT_ROUNDS, featuresCol="features", predictionCol="cluster").fit(worded)
    return model.transform(described).withColumn("topic", F.col("cluster").cast("string")).drop("features", "cluster")


def rake(cells: np.ndarray, tokens: np.ndarray, targets: list[np.ndarray], max_weight: float = np.inf) -> np.ndarray:
    """Weight per cell that gives each property its target shares of tokens.

    ``cells`` has a column of class numbers per property, ``targets`` the share
    of each class. If the targets contradict each other, the last one holds.
    Where they ask for weights above ``max_weight``, they are met as far as
    that allows.
    """
    weights = np.ones(len(tokens))
    for _ in range(MAX_ROUNDS):
        before = weights.copy()
        for classes, target in zip(cells.T, targets, strict=True):
            held = np.bincount(classes, weights * tokens, len(target))
            factor = np.divide(target * tokens.sum(), held, out=np.ones(len(target)), where=held > 0)
            weights = np.minimum(weights * factor[classes], max_weight)
        if np.abs(weights - before).max() <= TOLERANCE * weights.max():
            break
    return weights


def copies(weight: Column, *drawn_by: str, seed: int = 1) -> Column:
    """How often a document of this weight enters the sample: its whole part, and once more with the rest as probability.

    The draw depends on the columns ``drawn_by`` and the seed alone.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(*drawn_by, F.lit(seed)), 11) + 0.5) / float(2**53)
    return F.floor(weight) + (draw < weight - F.floor(weight)).cast("bigint")


def mix(spark: SparkSession, docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, max_weight: float = np.inf,
        seed: int = 1) -> DataFrame:
    """Per document its classes, tokens, weight, and how many copies of it the sample holds.

    ``targets`` maps source, lang or topic to wanted shares by class; classes
    not named share what is left as they do now. Without targets a property's
    shares are flattened; where that contradicts a target, the target holds.
    The sample has as many tokens as the documents, as expected value, unless
    ``max_weight`` limits the copies. ``probability`` is that of at least one
    copy, and ``kept`` tells whether there is one. The draw depends on doc_id
    and seed alone. Documents without words enter at most once.

    Every combination of a source, a language and a topic is one number on the
    driver, so sources should be collections, not single pages.
    """
    targets = targets or {}
    # Null values are a class of their own.
    classes = {name: F.coalesce(F.col(name).cast("string"), F.lit("(none)")) for name in PROPERTIES}
    documents = keep(spark, with_topics(docs).withColumns(classes), "mixing")
    cells = documents.groupBy(*PROPERTIES).agg(F.sum("tokens").alias("tokens")).orderBy(*PROPERTIES).collect()
    tokens = np.array([c.tokens for c in cells], float)
    # The last property raked holds exactly, so those with targets come last.
    coded, wanted = [], []
    for name in sorted(PROPERTIES, key=lambda name: name in targets):
        names, codes = np.unique([c[name] for c in cells], return_inverse=True)
        coded.append(codes)
        wanted.append(_target(list(names), np.bincount(codes, tokens, len(names)) / max(tokens.sum(), 1), targets.get(name)))
    weights = rake(np.stack(coded, axis=1), tokens, wanted, max_weight) if cells else tokens
    table = spark.createDataFrame(
        [(*(c[n] for n in PROPERTIES), float(w)) for c, w in zip(cells, weights, strict=True)],
        "source string, lang string, topic string, weight double",
    )
    weight = F.when(F.col("tokens") > 0, F.col("weight")).otherwise(F.least("weight", F.lit(1.0)))
    weighted = documents.join(table, list(PROPERTIES)).withColumn("weight", weight)
    return weighted.withColumn("copies", copies(F.col("weight"), "doc_id", seed=seed)).select(
        "doc_id", *PROPERTIES, "tokens", F.least("weight", F.lit(1.0)).alias("probability"), (F.col("copies") > 0).alias("kept"), "weight", "copies"
    )


def _target(names: list[str], shares: np.ndarray, wanted: Mapping[str, float] | None) -> np.ndarray:
    if wanted is None:
        flat = np.where(shares > 0, shares, 0) ** FLATTEN
        return flat / max(flat.sum(), 1e-300)
    named = np.array([name in wanted for name in names])
    target = np.where(named, [wanted.get(name, 0.0) for name in names], shares)
    rest = target[~named].sum()
    target[~named] *= max(1 - target[named].sum(), 0) / rest if rest else 0
    return target / max(target.sum(), 1e-300)


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
