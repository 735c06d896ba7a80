"""Refund likelihood of each sale, learned from the stored refund status.

A random forest (Spark MLlib, trained across the cluster) on basket and
context features: basket size and value, discount, payment method, cashier
role, local hour and day of week. Trees find patterns that need several
features together, such as large sales by one payment method. Features are
built with DataFrame aggregations; MLlib's encoders and trees stay in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date, local_hour, lookback_start
from ledgerloom.sources.tables import once

PAYMENTS = ("cash", "card", "ewallet")
ROLES = ("cashier", "manager")
CATEGORICAL = ("payment_method", "role", "hour", "dow")
NUMERIC = ("line_count", "log_subtotal", "log_total", "has_discount", "discount_share")


def sale_features(sales: DataFrame, lines: DataFrame, users: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per sale (once per id) with model features and label (1.0 when refunded)."""
    s = once(
        sales, "id", "user_id", "subtotal", "total_amount", "discount_amount", "payment_method", "created_at", "refund_status"
    )
    counts = once(lines, "id", "transaction_id").groupBy("transaction_id").agg(F.count(F.lit(1)).alias("line_count"))
    roles = users.select(F.col("id").alias("uid"), F.col("role"))
    sub = F.coalesce(F.col("subtotal").cast("double"), F.lit(0.0))
    disc = F.coalesce(F.col("discount_amount").cast("double"), F.lit(0.0))
    return (
        s.join(counts, F.col("id") == F.col("transaction_id"), "left")
        .join(roles, F.col("user_id") == F.col("uid"), "left")
        .select(
            F.col("id").alias("transaction_id"),
            # Anything else shares one value: trees need a bounded number of them.
            F.when(F.col("payment_method").isin(*PAYMENTS), F.col("payment_method")).otherwise("other").alias("payment_method"),
            F.when(F.col("role").isin(*ROLES), F.col("role")).otherwise("other").alias("role"),
            F.coalesce(local_hour(F.col("created_at"), tz), F.lit(-1)).cast("string").alias("hour"),
            F.coalesce(F.dayofweek(local_date(F.col("created_at"), tz)), F.lit(0)).cast("string").alias("dow"),
            F.coalesce(F.col("line_count"), F.lit(0)).cast("double").alias("line_count"),
            F.log1p(F.greatest(sub, F.lit(0.0))).alias("log_subtotal"),
            F.log1p(F.greatest(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_total"),
            (disc > 0).cast("double").alias("has_discount"),
            F.when(sub > 0, disc / sub).otherwise(F.lit(0.0)).alias("discount_share"),
            "created_at",
            F.col("refund_status"),
            (F.col("refund_status") == F.lit("refunded")).cast("double").alias("label"),
        )
    )


def refund_pipeline(trees: int = 40, depth: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_ix" for c in CATEGORICAL]], outputCol="features")
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, maxBins=64, seed=1)
    return Pipeline(stages=[*indexers, assembler, model])


def decided(sales: DataFrame) -> DataFrame:
    """Sales whose outcome is known: completed or refunded."""
    return sales.filter(F.col("refund_status").isin("completed", "refunded"))


def train(features: DataFrame) -> PipelineModel:
    return refund_pipeline().fit(decided(features))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(transaction_id, refund_probability) for every sale."""
    p = model.transform(features)
    return p.select("transaction_id", vector_to_array("probability")[1].alias("refund_probability"))


def score_held_out(features: DataFrame, days: int) -> DataFrame:
    """(transaction_id, refunded, score) for sales of the last `days` × 24 hours, learned from all earlier ones."""
    dated = features.filter("created_at is not null")
    start = lookback_start(dated.agg(F.max("created_at")).scalar(), days)
    held_out = dated.filter(F.col("created_at") > start)
    scores = score(train(dated.filter(F.col("created_at") <= start)), held_out)
    labels = held_out.select("transaction_id", (F.col("label") == 1.0).alias("refunded"))
    return labels.join(scores, "transaction_id").select("transaction_id", "refunded", F.col("refund_probability").alias("score"))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Per source, the share of pairs of a refunded and another sale where the refunded one scores higher; ties count half.

    Counted over distinct scores, so no pair is ever built.
    """
    levels = scores.groupBy("source", "score").agg(F.count_if("refunded").alias("hits"), F.count_if(~F.col("refunded")).alias("others"))
    below = Window.partitionBy("source").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    right = F.col("hits") * (F.coalesce(F.sum("others").over(below), F.lit(0)) + F.col("others") / 2)
    pairs = F.sum("hits").cast("double") * F.sum("others")
    return levels.withColumn("right", right).groupBy("source").agg(F.try_divide(F.sum("right"), pairs).alias("rightly_ordered"))
