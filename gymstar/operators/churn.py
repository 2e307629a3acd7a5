"""Which active members will stop coming: a model trained on earlier periods.

Members are looked at on earlier days, with what was known then, and the ``AHEAD`` days after tell
the outcome. Nothing dated after the day of scoring is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymstar.operators.facts import counted_visits
from gymstar.sources.publish import write_part
from gymstar.sources.warehouse import Warehouse

ACTIVE_DAYS, AHEAD = 90, 60
LOOK_BACKS = (AHEAD, AHEAD + 30, AHEAD + 60)  # days before the day of scoring on which members are looked at for training
SPANS = (14, 30, 60, ACTIVE_DAYS, 180, 365)
TRAITS = [*(f"log_{n}d" for n in SPANS), "log_since_last", "log_since_first"]
HELD_OUT_PERCENT = 20
METRICS = "rows_train long, rows_test long, auc double, auc_fewest_visits double"


def visit_days(wh: Warehouse, as_of: dt.date) -> DataFrame:
    """(client_id, full_date, n): visits of each member per day up to ``as_of``."""
    visits = counted_visits(wh, cal_cols=["full_date"], resolve_room=False, where=F.col("full_date") <= F.lit(as_of))
    return visits.groupBy("client_id", "full_date").agg(F.count("*").alias("n")).join(wh.table("members").select("client_id"), "client_id")


def active_members(days: DataFrame, look_days: list[dt.date]) -> DataFrame:
    """For each of ``look_days`` the members with a visit in the ``ACTIVE_DAYS`` before it: traits known then, and ``stayed_away`` after."""
    seen = days.withColumn("look_day", F.explode(F.array(*map(F.lit, look_days))))
    ago = F.datediff("look_day", "full_date")
    known = ago >= 0
    count = lambda span: F.coalesce(F.sum(F.when(known & (ago < span), F.col("n"))), F.lit(0))
    return (seen.groupBy("client_id", "look_day")
            .agg(*[F.log1p(count(s)).alias(f"log_{s}d") for s in SPANS], count(ACTIVE_DAYS).alias("visits_90d"),
                 F.min(F.when(known, ago)).alias("days_since_last"), F.max(F.when(known, ago)).alias("_first"),
                 F.max(F.when(ago.between(-AHEAD, -1), 1)).isNull().cast("double").alias("stayed_away"))
            .where("visits_90d > 0")
            .withColumn("log_since_last", F.log1p("days_since_last")).withColumn("log_since_first", F.log1p("_first")).drop("_first"))


def churn_risk(wh: Warehouse, as_of: dt.date, model_dir: str) -> DataFrame:
    """(client_id, visits_90d, days_since_last, churn_probability) for every active member on ``as_of``.

    The model is saved to ``model_dir``/model, and its quality on members held out of training to ``model_dir``/metrics: how often
    one who stayed away scores above one who came, also when ranking by fewest visits. Where that simpler order is the
    better one, the number of visits is the model's only trait. If all outcomes are alike no model is trained and the probability is
    that outcome (0.5 where there are none).
    """
    spark = wh.spark
    days = write_part(visit_days(wh, as_of), f"{model_dir}/days")
    rows = write_part(active_members(days, [as_of - dt.timedelta(days=n) for n in LOOK_BACKS])
                      .withColumn("held_out", F.pmod(F.xxhash64("client_id"), F.lit(100)) < HELD_OUT_PERCENT).repartition("client_id"), f"{model_dir}/rows")
    now = active_members(days, [as_of])
    train, test = rows.where("NOT held_out"), rows.where("held_out")
    outcomes = sorted(r[0] for r in train.select("stayed_away").distinct().collect())
    if len(outcomes) < 2:
        probability = F.lit(outcomes[0] if outcomes else 0.5)
        scores = now.withColumn("churn_probability", probability)
    else:
        order = BinaryClassificationEvaluator(labelCol="stayed_away", rawPredictionCol="score")
        quality = lambda scored: order.evaluate(scored) if test.select("stayed_away").distinct().count() == 2 else None
        fewest = quality(test.withColumn("score", -F.col("visits_90d").cast("double")))

        def fit(traits: list[str]) -> PipelineModel:
            vectors = VectorAssembler(inputCols=traits, outputCol="features")
            learner = LogisticRegression(featuresCol="features", labelCol="stayed_away", regParam=0.001)
            return PipelineModel(stages=[vectors, learner.fit(vectors.transform(train))])

        chance = lambda model, members: model.transform(members).withColumn("score", vector_to_array("probability")[1])
        model = fit(TRAITS)
        auc = quality(chance(model, test))
        if auc is not None and auc < fewest:
            model = fit([f"log_{ACTIVE_DAYS}d"])
            auc = quality(chance(model, test))
        model.write().save(f"{model_dir}/model")
        spark.createDataFrame([(train.count(), test.count(), auc, fewest)], METRICS).coalesce(1).write.json(f"{model_dir}/metrics")
        # Sums of a distributed fit can differ in their last digits from run to run.
        scores = chance(model, now).withColumn("churn_probability", F.round("score", 6))
    return write_part(scores.select("client_id", "visits_90d", "days_since_last", "churn_probability"), f"{model_dir}/scores")
