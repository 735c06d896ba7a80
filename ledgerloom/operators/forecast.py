"""Daily demand forecast per product for restocking.

Model: a product's level times a shrunken day-of-week factor from the trailing
`season_weeks` weeks. The level is the median of its last four-week totals, so
that a single bulk sale doesn't raise it. How many of them count is chosen on
the history itself: the number that would have forecast its last months best.
All are plain grouped sums over
the sales history; no calendar is densified, since a day without sales simply
adds nothing to a sum. Forecast rows are the product's level spread over a
bounded horizon with explode(sequence(...)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date
from ledgerloom.operators.reports import completed, completed_lines
from ledgerloom.sources.tables import once_by, spread

STRETCH_DAYS = 28
# Four-week stretches that a product's level may look back.
LOOK_BACKS = (1, 3, 6, 12)


def daily_quantity(lines: DataFrame, sales: DataFrame, tz: str = "UTC") -> DataFrame:
    """(product_id, sale_date, quantity) over lines of completed sales."""
    days = once_by(completed(sales), "id", "created_at", table=lines).select(
        F.col("id").alias("sale_id"), local_date(F.col("created_at"), tz).alias("sale_date")
    )
    ln = completed_lines(lines, sales, "product_id", "quantity").filter(F.col("product_id").isNotNull())
    sold = ln.join(days, F.col("transaction_id") == F.col("sale_id"), "inner").select("product_id", "sale_date", "quantity")
    return (
        spread(sold, lines, "product_id", "sale_date")
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").cast("double").alias("quantity"))
    )


def four_week_totals(daily: DataFrame, today: Column, count: int) -> DataFrame:
    """(product_id, totals): quantities of the last `count` four-week stretches, newest first, back to the product's first sale among them."""
    age = F.datediff(today, F.col("sale_date"))
    stretch = F.floor(age / STRETCH_DAYS).cast("int").alias("stretch")
    sums = daily.filter((age >= 0) & (age < count * STRETCH_DAYS)).groupBy("product_id", stretch).agg(F.sum("quantity").alias("quantity"))
    by_stretch = sums.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("stretch", "quantity"))).alias("sold"), F.max("stretch").alias("first")
    )
    totals = F.transform(F.sequence(F.lit(0), F.col("first")), lambda i: F.coalesce(F.try_element_at("sold", i), F.lit(0.0)))
    return by_stretch.select("product_id", totals.alias("totals"))


def _median(values: Column) -> Column:
    """Median of an array; null if it is empty."""
    ordered, size = F.sort_array(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i / 2).cast("int"))
    return (middle(size - 1) + middle(size)) / 2


def choose_look_back(daily: DataFrame, today: Column, spans: tuple[int, ...] = LOOK_BACKS, origins: int = 3) -> int:
    """How many stretches a level should look back: the number that forecasts the last `origins` stretches with the least error.

    Each stretch is forecast from earlier ones only. Equal errors go to the larger number, which a bulk sale moves less.
    """
    totals = four_week_totals(daily, today, origins + max(spans))
    guess = lambda k, n: F.greatest(F.coalesce(_median(F.slice("totals", k + 2, n)), F.lit(0.0)), F.lit(0.0))
    miss = lambda k, n: F.abs(guess(k, n) - F.coalesce(F.get("totals", F.lit(k)), F.lit(0.0)))
    errors = totals.agg(*(F.sum(sum((miss(k, n) for k in range(origins)), F.lit(0.0))).alias(str(n)) for n in spans)).first()
    return min(spans, key=lambda n: (round(errors[str(n)] or 0.0, 6), -n))


def expected_quantities(
    daily: DataFrame, today: Column, horizon_days: int, look_back: int | None = None, season_weeks: int = 12, shrink: float = 1.0
) -> DataFrame:
    """(product_id, forecast_date, quantity) for the days after `today`; products without a positive level have none."""
    look_back = look_back or choose_look_back(daily, today)
    levels = four_week_totals(daily, today, look_back).select("product_id", (_median(F.col("totals")) / STRETCH_DAYS).alias("level"))
    age = F.datediff(today, F.col("sale_date"))
    hist = daily.filter((age >= 0) & (age < season_weeks * 7))
    seasons = hist.groupBy("product_id").agg(F.sum("quantity").alias("season_total"))
    per_product = levels.join(seasons, "product_id", "left")
    per_dow = hist.groupBy("product_id", F.dayofweek("sale_date").alias("dow")).agg(F.sum("quantity").alias("dow_total"))
    mean_dow = F.col("season_total") / 7.0
    seasonal = (F.coalesce(F.col("dow_total"), F.lit(0.0)) + shrink * mean_dow) / ((1.0 + shrink) * mean_dow)
    factor = F.when(F.col("season_total") > 0, seasonal).otherwise(1.0)
    ahead = per_product.filter(F.col("level") > 0).select(
        "product_id", "level", "season_total", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("step")
    ).withColumn("forecast_date", F.date_add(today, F.col("step")))
    return ahead.join(
        per_dow, (ahead.product_id == per_dow.product_id) & (F.dayofweek("forecast_date") == per_dow.dow), "left"
    ).select(ahead.product_id, "forecast_date", (F.col("level") * factor).alias("quantity"))


def forecast_demand(
    daily: DataFrame,
    products: DataFrame,
    as_of: Column,
    horizon_days: int = 14,
    look_back: int | None = None,
    season_weeks: int = 12,
    shrink: float = 1.0,
    tz: str = "UTC",
) -> DataFrame:
    """Per product and future date: forecast quantity, with stock on hand and days of cover."""
    scored = expected_quantities(daily, local_date(as_of, tz), horizon_days, look_back, season_weeks, shrink)
    total = scored.groupBy("product_id").agg(F.sum("quantity").alias("_horizon_total"))
    stock = products.select(F.col("id").alias("product_id"), "stock_quantity")
    return (
        scored.join(total, "product_id")
        .join(stock, "product_id", "left")
        .select(
            "product_id",
            "forecast_date",
            F.round("quantity", 3).alias("forecast_quantity"),
            "stock_quantity",
            F.when(
                F.col("_horizon_total") > 0,
                F.col("stock_quantity").cast("double") / (F.col("_horizon_total") / horizon_days),
            ).alias("days_of_cover"),
        )
    )


def backtest(daily: DataFrame, products: DataFrame, window_days: int = 28) -> DataFrame:
    """The forecast of the last `window_days` of `daily` from the days before, beside what was sold and a plain trailing mean.

    One row per known product that sold before the window: (product_id, actual, naive, forecast).
    """
    known = daily.filter("sale_date is not null").join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    last = daily.agg(F.max("sale_date")).scalar()
    age = F.datediff(last, F.col("sale_date"))
    sums = known.groupBy("product_id").agg(
        F.sum(F.when(age < window_days, F.col("quantity")).otherwise(0.0)).alias("actual"),
        F.sum(F.when((age >= window_days) & (age < 2 * window_days), F.col("quantity")).otherwise(0.0)).alias("naive"),
        F.max(age >= window_days).alias("sold_before"),
    )
    earlier = known.filter(age >= window_days)
    ahead = expected_quantities(earlier, F.date_sub(last, window_days), window_days).groupBy("product_id").agg(F.sum("quantity").alias("forecast"))
    return sums.filter("sold_before").join(ahead, "product_id", "left").select("product_id", "actual", "naive", F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
