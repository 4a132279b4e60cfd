"""Predictive jobs over the loaded star, trained and scored with Spark.

* ``eta_model``: hours from pickup to delivery as the median of the most
  specific segment with enough training shipments (partner and delivering hub,
  then partner, then all), since the median minimises absolute error.
* ``delay_risk_model``: probability that a shipment will have a delay event,
  from Spark ML logistic regression on what is known at pickup.
* ``volume_forecast``: daily hub volume as the mean of the same weekday over
  the last weeks of training, which follows the weekly cycle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.operators.dimensions import master_by_code
from parcelmart.plans.star import Star
from parcelmart.session import maybe_broadcast, new_work_dir


def pickup_features(star: Star, hub_master: DataFrame | None = None) -> DataFrame:
    """Per shipment: its earliest PICKED_UP fact's attributes and its earliest delivering hub."""
    f = star.fact
    pick = (
        f.where(F.col("status") == "PICKED_UP")
        .groupBy("shipment_id")
        .agg(F.min(F.struct("event_time", "status", "hub_id", "partner_id", "weight_kg", "destination_pincode")).alias("_p"))
        .select(
            "shipment_id",
            F.col("_p.event_time").alias("picked_up_at"),
            F.col("_p.hub_id").alias("pickup_hub_id"),
            F.col("_p.partner_id").alias("partner_id"),
            F.col("_p.weight_kg").cast("double").alias("weight_kg"),
            F.col("_p.destination_pincode").alias("destination_pincode"),
        )
    )
    deliver = (
        f.where(F.col("status") == "DELIVERED")
        .groupBy("shipment_id")
        .agg(F.min(F.struct("event_time", "hub_id")).alias("_d"))
        .select("shipment_id", F.col("_d.event_time").alias("delivered_at"), F.col("_d.hub_id").alias("delivery_hub_id"))
    )
    out = pick.join(deliver, "shipment_id", "left").withColumns(
        {"pickup_hour": F.hour("picked_up_at"), "pickup_weekday": F.weekday("picked_up_at")}
    )
    if hub_master is not None:
        kinds = master_by_code(hub_master).select(F.col("_code").alias("hub_code"), "hub_type", "region")
        hubs = maybe_broadcast(
            star.dim_hub.select("hub_id", "hub_code").join(kinds, "hub_code", "left").select("hub_id", "hub_type", "region")
        )
        out = out.join(
            hubs.select(F.col("hub_id").alias("pickup_hub_id"), F.col("hub_type").alias("pickup_hub_type"),
                        F.col("region").alias("pickup_region")),
            "pickup_hub_id",
            "left",
        )
    return out


def eta_model(star: Star, split: dt.datetime, min_segment: int = 30) -> DataFrame:
    """Predicted pickup-to-delivery hours for shipments picked up at or after ``split``."""
    from parcelmart.functions.times import hours_between

    ex = pickup_features(star).where(F.col("delivered_at").isNotNull()).withColumn(
        "actual_hours", hours_between("delivered_at", "picked_up_at")
    ).where(F.col("actual_hours") >= 0)
    train = ex.where(F.col("picked_up_at") < F.lit(split))
    test = ex.where(F.col("picked_up_at") >= F.lit(split))
    levels = [["partner_id", "delivery_hub_id"], ["partner_id"]]
    pred = test.select("shipment_id", "actual_hours", *{c for lv in levels for c in lv})
    median = F.percentile_approx("actual_hours", 0.5, 100_000)
    cols = []
    for i, keys in enumerate(levels):
        segments = train.groupBy(*keys).agg(median.alias(f"_m{i}"), F.count("*").alias("_n")).where(F.col("_n") >= min_segment)
        pred = pred.join(maybe_broadcast(segments.drop("_n")), keys, "left")
        cols.append(F.col(f"_m{i}"))
    overall = train.agg(median).first()[0]
    return pred.select("shipment_id", "actual_hours", F.coalesce(*cols, F.lit(overall).cast("double")).alias("predicted_hours"))


def delay_risk_model(star: Star, hub_master: DataFrame, split: dt.datetime) -> DataFrame:
    """Probability of a delay event for shipments picked up at or after ``split``."""
    delayed = star.fact.groupBy("shipment_id").agg(F.max(F.col("is_delayed").cast("int")).alias("label"))
    ex = pickup_features(star, hub_master).join(delayed, "shipment_id")
    ex = ex.withColumns(
        {
            "partner_key": F.col("partner_id").cast("string"),
            "hub_type_key": F.coalesce("pickup_hub_type", F.lit("unknown")),
            "region_key": F.coalesce("pickup_region", F.lit("unknown")),
            "heavy": (F.coalesce("weight_kg", F.lit(0.0)) > 30).cast("double"),
            "label": F.col("label").cast("double"),
        }
    )
    # Every stage of the fit reads the examples, so they are written once.
    spark = star.fact.sparkSession
    path = new_work_dir(spark, "delay-risk-examples")
    ex.write.parquet(path)
    ex = spark.read.schema(ex.schema).parquet(path)
    train = ex.where(F.col("picked_up_at") < F.lit(split))
    test = ex.where(F.col("picked_up_at") >= F.lit(split))
    cats = ["partner_key", "hub_type_key", "region_key"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["heavy"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    fitted = Pipeline(stages=stages).fit(train)
    # Keep the trained model as an artifact in the shared folder and score with
    # the stored copy, which carries no training summary.
    model_dir = new_work_dir(spark, "delay-risk-model")
    fitted.write().save(model_dir)
    scored = PipelineModel.load(model_dir).transform(test)
    return scored.select(
        "shipment_id",
        (F.col("label") > 0).alias("delayed"),
        vector_to_array("probability")[1].alias("probability"),
    )


def daily_volume(star: Star, first: dt.date, last: dt.date) -> DataFrame:
    """Facts per hub code and date in [first, last], zero on dates without facts."""
    counts = star.fact.where(F.col("date_key").between(F.lit(first), F.lit(last))).groupBy("hub_id", "date_key").agg(
        F.count(F.lit(1)).alias("actual")
    )
    hubs = maybe_broadcast(star.dim_hub.select("hub_id", "hub_code"))
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    grid = counts.select("hub_id").distinct().withColumn("date_key", F.explode(days))
    return (
        grid.join(counts, ["hub_id", "date_key"], "left")
        .join(hubs, "hub_id")
        .select("hub_code", "date_key", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
    )


def volume_forecast(
    star: Star, first: dt.date, train_end: dt.date, last: dt.date, top: int = 20, weeks: int = 3
) -> DataFrame:
    """Forecast (train_end, last] for the ``top`` busiest hubs from same-weekday means."""
    volume = daily_volume(star, first, last)
    train = volume.where(F.col("date_key") <= F.lit(train_end))
    busiest = train.groupBy("hub_code").agg(F.sum("actual").alias("_total"))
    w = Window.orderBy(F.col("_total").desc(), F.col("hub_code").asc())
    busiest = busiest.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).select("hub_code")
    recent = train.where(F.col("date_key") > F.lit(train_end - dt.timedelta(days=7 * weeks)))
    profile = recent.groupBy("hub_code", F.weekday("date_key").alias("_wd")).agg(F.avg("actual").alias("forecast"))
    horizon = volume.where(F.col("date_key") > F.lit(train_end)).join(busiest, "hub_code")
    return (
        horizon.withColumn("_wd", F.weekday("date_key"))
        .join(profile, ["hub_code", "_wd"], "left")
        .select("hub_code", "date_key", "actual", F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)).alias("forecast"))
    )


def roc_auc(scored: DataFrame, score: str = "probability", label: str = "delayed") -> float:
    """Area under the ROC curve (Mann-Whitney form, ties counted half).

    Rows are first counted per distinct score, so the ordered pass runs over
    distinct scores only.
    """
    per = scored.groupBy(score).agg(
        F.count_if(F.col(label)).alias("_pos"), F.count_if(~F.col(label)).alias("_neg")
    )
    below = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    row = per.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_u"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ).first()
    return float(row["_u"]) / (row["_p"] * row["_n"]) if row["_p"] and row["_n"] else float("nan")
