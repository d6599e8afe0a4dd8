"""A price-per-m2 model over listing attributes that flags listings priced far below it.

A linear model on the log of the unit price, with one-hot location and building
attributes, is fitted with Spark ML on each listing's latest snapshot row; the
model then scores every snapshot row. All fitting and scoring is distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatetrack.functions.text import strip

CATEGORIES = ["city", "district", "floor_level", "building_type", "decoration", "layout_structure", "has_elevator"]
NUMERIC = ["log_area", "total_floors_f", "rooms"]
# A listing is flagged when its price per m2 is below this share of the estimate.
FLAG_RATIO = 0.7


def features(snapshot: DataFrame) -> DataFrame:
    """Model inputs of each snapshot row with a positive price and area."""
    rows = snapshot.filter((F.col("total_price") > 0) & (F.col("gross_area") > 0))
    unit = F.col("total_price").cast("double") * 10000.0 / F.col("gross_area").cast("double")
    rooms = F.regexp_extract(F.col("layout"), r"([0-9]+)室", 1)
    out = rows.select(
        "*",
        unit.alias("unit_price_actual"),
        F.log(unit).alias("label"),
        F.log(F.col("gross_area").cast("double")).alias("log_area"),
        F.coalesce(F.col("total_floors").cast("double"), F.lit(0.0)).alias("total_floors_f"),
        F.coalesce(rooms.try_cast("double"), F.lit(0.0)).alias("rooms"),
    )
    for c in CATEGORIES:
        out = out.withColumn(c + "_key", F.coalesce(strip(F.col(c)), F.lit("?")))
    return out


def pipeline() -> Pipeline:
    keys = [c + "_key" for c in CATEGORIES]
    stages = [
        StringIndexer(inputCols=keys, outputCols=[k + "_ix" for k in keys], handleInvalid="keep"),
        OneHotEncoder(inputCols=[k + "_ix" for k in keys], outputCols=[k + "_vec" for k in keys], handleInvalid="keep"),
        VectorAssembler(inputCols=[k + "_vec" for k in keys] + NUMERIC, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def training_rows(snapshot: DataFrame) -> DataFrame:
    """Each listing once: its latest snapshot row."""
    w = Window.partitionBy("city", "listing_id").orderBy(F.col("snapshot_date").desc())
    return snapshot.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def fit(snapshot: DataFrame):
    return pipeline().fit(features(training_rows(snapshot)))


def score(model, snapshot: DataFrame) -> DataFrame:
    """Estimate and flag of every snapshot row; both null for rows without a positive price and area."""
    scored = model.transform(features(snapshot))
    estimate = F.exp(F.col("prediction"))
    known = scored.select(
        "city", "snapshot_date", "listing_id", "district", "community",
        F.round("unit_price_actual", 2).alias("unit_price_actual"),
        F.round(estimate, 2).alias("unit_price_estimate"),
        F.round(F.col("unit_price_actual") / estimate, 4).alias("price_ratio"),
        (F.col("unit_price_actual") < estimate * FLAG_RATIO).alias("underpriced"),
    )
    rest = snapshot.filter(~F.coalesce((F.col("total_price") > 0) & (F.col("gross_area") > 0), F.lit(False)))
    return known.unionByName(rest.select(*known.columns[:5]), allowMissingColumns=True)


def listing_price_model(snapshot: DataFrame) -> DataFrame:
    return score(fit(snapshot), snapshot)
