"""Planning models: product demand forecast and refund likelihood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import forecast as FC
from ledgerloom.operators import refund_model as RM
from ledgerloom.operators.reports import resolve_as_of
from ledgerloom.session import run_dir, write_and_read
from ledgerloom.sources.tables import Tables, spread


def _daily_quantity(t: Tables, tz: str) -> DataFrame:
    """Quantity sold per product and day, computed once and dealt by product, as the forecast sums it per product many times."""
    daily = write_and_read(FC.daily_quantity(t.transaction_lines, t.pos_transactions, tz), "daily_quantity")
    return spread(daily, daily, "product_id")


def forecast_product_demand(
    spark: SparkSession, location: str, as_of=None, horizon_days: int = 14, tz: str = "UTC"
) -> DataFrame:
    """Daily quantity forecast per product for the `horizon_days` after as_of (default: latest sale)."""
    t = Tables(spark, location)
    return FC.forecast_demand(_daily_quantity(t, tz), t.products, resolve_as_of(t.pos_transactions, as_of), horizon_days, tz=tz)


def forecast_product_demand_backtest(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """The forecast of the last four weeks, made without them, beside what was sold and a trailing mean."""
    t = Tables(spark, location)
    return FC.backtest(_daily_quantity(t, tz), t.products)


def predict_refund_likelihood(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Refund probability of every sale from a model trained on the stored refund status."""
    t = Tables(spark, location)
    features = write_and_read(RM.sale_features(t.pos_transactions, t.transaction_lines, t.users, tz), "refund_features")
    model = RM.train(features)
    return RM.score(model, features)


def score_held_out_refunds(
    spark: SparkSession, labelled: dict[str, DataFrame], lines: DataFrame, users: DataFrame, out: str | None = None, days: int = 60, tz: str = "UTC"
) -> DataFrame:
    """Scores of the last `days` of sales by models that learned from earlier ones: (source, transaction_id, refunded, score).

    `labelled` has the sales under each name of a label source, with the labels
    in refund_status. Writes to `<out>/ranking` per source the share of pairs of
    a refunded and another held-out sale that the scores order rightly.
    """
    out = (out or run_dir(spark, "score_held_out_refunds")).rstrip("/")
    for source, sales in labelled.items():
        features = write_and_read(RM.sale_features(RM.decided(sales), lines, users, tz), "refund_features")
        RM.score_held_out(features, days).write.mode("overwrite").parquet(f"{out}/scores/source={source}")
    scores = spark.read.parquet(f"{out}/scores").select("source", "transaction_id", "refunded", "score")
    RM.ranking_quality(scores).write.mode("overwrite").parquet(f"{out}/ranking")
    return scores
