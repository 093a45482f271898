"""Forecasts of discount depth from labels and product age.

Discounts deepen as a product ages, at a pace of its category, and are deeper in sale events,
in some conditions and on some marketplaces. A linear model with these effects is fitted to the
mean discount of every cell of labels and age, weighted by its rows, so the fit reads the
snapshots once and then works on a small table. Labels never seen before have no effect of their
own: a new model is forecast from its category and age, a new event from events in general.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.dates import month_diff
from pricelens.functions.joins import lookup
from pricelens.schema import NO_EVENT

# The labels that name an offer; rows without one of them are neither learned from nor forecast.
OFFER = ("product_category", "model_name", "platform", "condition")
# Labels with an effect of their own.
EFFECTS = ("category", "product", "platform", "condition", "event")
# Pull of all effects towards zero, so that a label with few rows stays near its kind.
SHRINKAGE = 0.02


class NothingToLearnError(ValueError):
    """No snapshot has a date, a discount and all labels of an offer."""


def _dated_offers(snap: DataFrame) -> DataFrame:
    return snap.dropna(subset=["snapshot_date", *OFFER])


def _product() -> list[Column]:
    """Spellings that differ only in case are one product."""
    return [F.lower("product_category").alias("category"), F.lower(F.concat_ws("\n", "product_category", "model_name")).alias("product")]


def _first_months(snap: DataFrame) -> DataFrame:
    return snap.filter("snapshot_date is not null").select(*_product(), "snapshot_date").groupBy("product").agg(F.min("snapshot_date").alias("first_seen"))


def _features(rows: DataFrame, first_seen: DataFrame) -> DataFrame:
    """The inputs of the model; an age below zero (a listing before the first known one) counts as zero."""
    labelled = lookup(rows.select("*", *_product()), first_seen, ["product"])
    age = F.greatest(month_diff("first_seen", "snapshot_date"), F.lit(0))
    return labelled.select(
        *rows.columns,
        "category",
        "product",
        F.lower("sale_event").alias("event"),
        F.when(F.col("sale_event") == NO_EVENT, 0.0).otherwise(1.0).alias("in_event"),
        age.cast("double").alias("age"),
        F.sqrt(age.cast("double")).alias("root_age"),
    )


class DiscountModel:
    """A fitted forecast with the first sighting of every product it has seen."""

    def __init__(self, effects: PipelineModel, first_seen: DataFrame):
        self.effects, self.first_seen = effects, first_seen

    def save(self, path: str) -> None:
        """Store the model under the new folder ``path``."""
        self.effects.write().save(f"{path}/effects")
        self.first_seen.write.parquet(f"{path}/first_seen")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DiscountModel:
        return cls(PipelineModel.load(f"{path}/effects"), spark.read.parquet(f"{path}/first_seen"))


def fit_discount_model(snap: DataFrame) -> DiscountModel:
    """Learn how deep discounts run from parsed snapshots."""
    first_seen = _first_months(snap)
    rows = _features(_dated_offers(snap).dropna(subset=["discount_pct"]), first_seen)
    inputs = ["category", "product", "platform", "condition", "event", "in_event", "age", "root_age"]
    cells = rows.groupBy(*inputs).agg(F.avg(F.col("discount_pct").cast("double")).alias("discount"), F.count("*").cast("double").alias("rows"))
    if cells.isEmpty():
        raise NothingToLearnError("no snapshot has a date, a discount, a category, a model, a platform and a condition")
    indexed, vectors = [f"{c}_index" for c in EFFECTS], [f"{c}_vector" for c in EFFECTS]
    stages = [
        StringIndexer(inputCols=list(EFFECTS), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=vectors, handleInvalid="keep"),
        Interaction(inputCols=["age", "category_vector"], outputCol="pace"),
        Interaction(inputCols=["root_age", "category_vector"], outputCol="early_pace"),
        VectorAssembler(inputCols=[*vectors, "in_event", "age", "root_age", "pace", "early_pace"], outputCol="features"),
        LinearRegression(labelCol="discount", weightCol="rows", regParam=SHRINKAGE, predictionCol="predicted"),
    ]
    return DiscountModel(Pipeline(stages=stages).fit(cells), first_seen)


def forecast_discounts(model: DiscountModel, labels: DataFrame) -> DataFrame:
    """``labels`` with the ``predicted`` discount of each row in percent, from 0 to 100.

    Only the labels and dates of the rows are used. A product that the model has not seen counts
    its age from its first date among ``labels``.
    """
    new = _first_months(labels).join(model.first_seen.select("product"), "product", "left_anti")
    rows = model.effects.transform(_features(labels, model.first_seen.unionByName(new)))
    return rows.select(*labels.columns, F.greatest(F.least("predicted", F.lit(100.0)), F.lit(0.0)).alias("predicted"))


def discount_forecast(model: DiscountModel, later: DataFrame, after: dt.date) -> DataFrame:
    """Forecast and observed mean discount of every offer, event and month of the snapshots
    ``later`` that are dated after ``after`` and have a discount.

    The forecast reads labels and dates alone, so no later price can change it.
    """
    rows = forecast_discounts(model, _dated_offers(later)).filter((F.col("snapshot_date") > F.lit(after)) & F.col("discount_pct").isNotNull())
    return rows.groupBy(*OFFER, "sale_event", F.trunc("snapshot_date", "month").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.avg(F.col("discount_pct").cast("double")).alias("actual_discount_pct"),
        F.avg("predicted").alias("predicted_discount_pct"),
    )
