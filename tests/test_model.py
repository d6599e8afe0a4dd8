"""The price model beats a per-district mean on held-out listings."""

from pyspark.sql import functions as F

from estatetrack.operators import model as M
from estatetrack.operators.snapshots import latest
from estatetrack.sources import tables


def test_model_beats_district_mean_on_held_out_rows(spark, data_root):
    snapshot = latest(tables.listing_snapshots(spark, f"{data_root.rstrip('/')}/sf0.01"))
    rows = M.training_rows(snapshot)
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    model = M.fit(train)
    scored = M.score(model, test).filter(F.col("unit_price_estimate").isNotNull())
    feats = M.features(train)
    means = feats.groupBy("city", "district").agg(F.avg("unit_price_actual").alias("mean"))
    joined = scored.join(means, ["city", "district"], "left").na.drop(subset=["mean"])
    err = joined.select(
        F.avg(F.abs(F.log(F.col("unit_price_actual") / F.col("unit_price_estimate")))).alias("model"),
        F.avg(F.abs(F.log(F.col("unit_price_actual") / F.col("mean")))).alias("baseline"),
    ).first()
    assert err["model"] < err["baseline"]
