"""Filling missing genres with a model learned from releases of known genre.

A release's genre is predicted from its styles, formats, country and year.
Every signal becomes a token (``style=Heavy Metal``, ``country=greece``,
``decade=199``, ...), tokens are hashed into a sparse vector, and a
multinomial Naive Bayes model is trained in one distributed aggregation pass.
The training label is a release's first listed genre value. Rows whose
genre cell is null or '' get the model's prediction; other rows keep theirs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.dates import strip_space, year_prefix
from cratedig.functions.multivalue import value_list
from cratedig.operators.relational import not_blank
from cratedig.schemas import COUNTRY, FORMAT, GENRE, RELEASE_ID, RELEASED, STYLE
from cratedig.sources.tables import read_genre_examples, read_releases

NUM_FEATURES = 1 << 18


def _tagged(values: Column, tag: str) -> Column:
    return F.transform(values, lambda v: F.concat(F.lit(tag + "="), v))


def genre_features(releases: DataFrame) -> DataFrame:
    """Add ``tokens`` (the release's signals) and ``label_genre`` (first genre value, or null)."""
    year = year_prefix(F.col(RELEASED))
    country = F.lower(strip_space(F.col(COUNTRY)))
    tokens = F.concat(
        _tagged(value_list(STYLE), "style"),
        _tagged(value_list(FORMAT), "format"),
        F.when(not_blank(country), F.array(F.concat(F.lit("country="), country))).otherwise(F.array()),
        F.when(year.rlike(r"^[0-9]{4}\z"), F.array(F.concat(F.lit("year="), year), F.concat(F.lit("decade="), F.substring(year, 1, 3))))
        .otherwise(F.array()),
    )
    first_genre = F.get(value_list(GENRE), 0)
    return releases.withColumn("tokens", F.coalesce(tokens, F.array())).withColumn("label_genre", first_genre)


def genre_pipeline(smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_genre", outputCol="label", handleInvalid="skip"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def train_genre_model(releases: DataFrame) -> PipelineModel:
    """Fit the model on rows that have a genre value."""
    labelled = genre_features(releases).where(F.col("label_genre").isNotNull())
    return genre_pipeline().fit(labelled)


def predict_genres(model: PipelineModel, releases: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` to every row (features without a label are fine)."""
    labels = model.stages[0].labels
    scored = model.transform(genre_features(releases).withColumn("label_genre", F.lit(labels[0])))
    return IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=labels).transform(scored)


def fill_genres(releases: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Every release row with its genre cell, the predicted genre and the filled genre."""
    model = model or train_genre_model(releases)
    predicted = predict_genres(model, releases)
    filled = F.when(not_blank(GENRE), F.col(GENRE)).otherwise(F.col("predicted_genre"))
    return predicted.select(RELEASE_ID, GENRE, "predicted_genre", filled.alias("filled_genre"))


def held_out_accuracy(releases: DataFrame, test_percent: int = 20) -> tuple[float, float]:
    """(model accuracy, majority-genre accuracy) on a held-out share of labelled rows.

    Rows are split by a hash of the release id, so every copy of a release falls
    on the same side.
    """
    labelled = genre_features(releases).where(F.col("label_genre").isNotNull())
    bucket = F.pmod(F.xxhash64(RELEASE_ID), F.lit(100))
    train, test = labelled.where(bucket >= test_percent), labelled.where(bucket < test_percent)
    model = genre_pipeline().fit(train)
    predicted = predict_genres(model, test.drop("label_genre")).join(
        test.select(RELEASE_ID, "tokens", F.col("label_genre").alias("truth")).dropDuplicates([RELEASE_ID]),
        [RELEASE_ID, "tokens"],
    )
    accuracy = predicted.agg(F.avg((F.col("predicted_genre") == F.col("truth")).cast("double"))).collect()[0][0]
    majority = train.groupBy("label_genre").count().orderBy(F.col("count").desc()).first()["label_genre"]
    baseline = test.agg(F.avg((F.col("label_genre") == majority).cast("double"))).collect()[0][0]
    return float(accuracy), float(baseline)


def run_genre_from_styles_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the table of genre examples and fill the releases table."""
    return fill_genres(read_releases(spark, data_dir), train_genre_model(read_genre_examples(spark, data_dir)))
