"""Demand models: price elasticity, next-week sales forecasting and stockout prediction.

Both forecasts use each earlier product-day as a training example, with features as of that day and a label from the
following week. To prevent leakage, training features and labels use only readings up to the cutoff.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    exp,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    ln,
    log1p,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfledger.models.evaluation import Evaluation, area_under_curve
from shelfledger.operators.sequences import exact_median
from shelfledger.reports.readings import (
    day_range_window,
    get_daily_product_metrics,
    product_history_window,
    with_category,
)
from shelfledger.reports.sales import compute_sales_deltas
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import (
    materialize,
    resolve_output_folder,
    temporary_steps,
)

READING_CUTOFF = dt.date(2024, 12, 20)
HORIZON_DAYS = 7
RECENT_DAYS = 14

# Cap a product's mean sales rate at this multiple of its typical rate, a geometric mean that is robust to spikes.
MAX_RATE_FACTOR = 2

# Round fitted weights for reproducibility: their last digits depend on task completion order.
_WEIGHT_DECIMALS = 6


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elasticity per category: the within-product OLS slope of ln(1 + daily units) on ln(price)."""
    data = Dataset(spark, data_dir)
    observations = compute_sales_deltas(get_daily_product_metrics(data)).filter(
        "days_covered = 1 AND units >= 0 AND price IS NOT NULL"
    )
    x, y = ln("price"), log1p("units")
    product_stats = (
        observations.groupBy("product_id")
        .agg(
            count("*").alias("observations"),
            (F.min("price") < F.max("price")).alias("price_varies"),
            regr_sxy(y, x).alias("xy"),
            regr_sxx(y, x).alias("xx"),
        )
        .filter("price_varies")
    )
    return (
        with_category(product_stats, data)
        .filter("category_id IS NOT NULL")
        .groupBy("category_id")
        .agg(
            count("*").alias("products"),
            F.sum("observations").alias("observations"),
            try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )


def forecast_units_sold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = READING_CUTOFF,
) -> DataFrame:
    """Forecast next week's units sold for each product with a sales counter reading on the cutoff date.

    Expected demand is split into the part covered by current stock and the part that requires restocking; a linear
    regression learns how much of each converts to sales. Reports mean absolute error against a median baseline.
    """
    folder = resolve_output_folder(spark, output_dir, "sales-forecast")
    with temporary_steps(spark):
        daily_metrics = _with_demand(
            get_daily_product_metrics(Dataset(spark, data_dir)), cutoff
        )
        targets = {
            "label": _next_week_increase("trusted_counter"),
            "actual_units": _next_week_increase("counter"),
        }
        daily_metrics = materialize(
            daily_metrics.withColumns(targets).filter(
                isnotnull("counter") & (col("date") <= cutoff)
            )
        )
        train_df = daily_metrics.filter("label IS NOT NULL")
        covered_demand = greatest(least("demand", "stock"), lit(0))
        features = [
            zeroifnull(when(isnotnull("demand"), part))
            for part in (covered_demand, col("demand") - covered_demand)
        ]
        features.append(isnull("demand").cast("double"))
        # Sales variance is roughly proportional to the mean, so down-weight errors on high-volume products.
        weighted_df = train_df.withColumn("weight", 1 / (1 + zeroifnull("demand")))
        estimator = LinearRegression(
            weightCol="weight", fitIntercept=False, regParam=1e-6
        )
        forecast = (
            _fit_linear_model(estimator, weighted_df, features)
            if _has_multiple_labels(train_df)
            else zeroifnull("demand")
        )
        predictions = daily_metrics.filter(col("date") == cutoff).withColumn(
            "forecast_units", greatest(forecast, lit(0.0))
        )
        saved_predictions = (folder / "predictions").write_table(
            predictions.select("product_id", "forecast_units", "actual_units")
        )
        median = exact_median(saved_predictions, [], "actual_units").first()["median"]
    mae_exprs = (
        avg(F.abs(col("actual_units") - pred))
        for pred in (col("forecast_units"), lit(median))
    )
    Evaluation(
        "mean absolute error",
        *saved_predictions.agg(*mae_exprs, count("actual_units")).first(),
    ).report(folder)
    return saved_predictions


def predict_stockouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = READING_CUTOFF,
) -> DataFrame:
    """Return next week's stockout ``risk`` and the actual outcome for each product in stock on the cutoff date.

    Fits a logistic regression on stock and expected demand, and reports ROC AUC.
    """
    folder = resolve_output_folder(spark, output_dir, "stockout-model")
    with temporary_steps(spark):
        daily_metrics = _with_demand(
            get_daily_product_metrics(Dataset(spark, data_dir)), cutoff
        )
        has_stockout = F.min("stock").over(day_range_window(1, HORIZON_DAYS)) <= 0
        daily_metrics = materialize(
            daily_metrics.withColumn("ran_out", has_stockout).filter(
                (col("stock") > 0) & (col("date") <= cutoff)
            )
        )
        full_horizon_df = daily_metrics.filter(date_add("date", HORIZON_DAYS) <= cutoff)
        train_df = full_horizon_df.filter("ran_out IS NOT NULL").withColumn(
            "label", col("ran_out").cast("int")
        )
        log_stock = log1p("stock")
        log_demand = log1p(zeroifnull("demand"))
        features = [log_stock, log_demand, isnull("demand").cast("double")]
        estimator = LogisticRegression(regParam=1e-4, tol=1e-5)
        log_odds = (
            _fit_linear_model(estimator, train_df, features)
            if _has_multiple_labels(train_df)
            else log_demand - log_stock
        )
        risk = 1 / (1 + exp(-log_odds))
        predictions = daily_metrics.filter(col("date") == cutoff).withColumns(
            {"stock_qty": col("stock"), "risk": risk}
        )
        saved_predictions = (folder / "predictions").write_table(
            predictions.select("product_id", "stock_qty", "ran_out", "risk")
        )
    area_under_curve(saved_predictions, "risk", "ran_out").report(folder)
    return saved_predictions


def _with_demand(daily_metrics: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return product-days with their ``trusted_counter`` and expected ``demand`` for the next week.

    Demand is based on the average of the all-time and recent sales rates, excluding intervals that started out of
    stock. It is null until the first valid interval.
    """
    valid_reading = when(
        isnotnull("trusted_counter"), struct("date", "trusted_counter", "stock")
    )
    prev_reading = last(valid_reading, ignorenulls=True).over(
        product_history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    delta = col("trusted_counter") - col("before.trusted_counter")
    is_valid_interval = (delta >= 0) & expr("(before.stock <= 0) IS NOT TRUE")
    interval_cols = {
        "sold": when(is_valid_interval, delta).cast("double"),
        "selling_days": when(is_valid_interval, date_diff("date", "before.date")),
    }
    cumulative_window = day_range_window(Window.unboundedPreceding, 0)
    recent_window = day_range_window(1 - RECENT_DAYS, 0)
    all_time_rate, recent_rate = (
        F.sum("sold").over(w) / F.sum("selling_days").over(w)
        for w in (cumulative_window, recent_window)
    )
    typical_rate = exp(
        avg(log1p(col("sold") / col("selling_days"))).over(cumulative_window)
    )
    rate = least(
        (all_time_rate + coalesce(recent_rate, all_time_rate)) / 2,
        MAX_RATE_FACTOR * typical_rate,
    )
    return (
        _with_cleaned_counter(daily_metrics, cutoff)
        .withColumn("before", prev_reading)
        .withColumns(interval_cols)
        .select(
            "product_id",
            "date",
            "counter",
            "stock",
            "trusted_counter",
            (HORIZON_DAYS * rate).alias("demand"),
        )
    )


def _with_cleaned_counter(daily_metrics: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add ``trusted_counter``: the counter with outliers and readings after the cutoff set to null.

    A reading is an outlier if its two neighbours are non-decreasing and it falls outside their range.
    """
    prev_value, next_value = (
        expr(f"{func}(known) IGNORE NULLS").over(product_history_window())
        for func in ("lag", "lead")
    )
    is_outlier = (prev_value <= next_value) & ~col("known").between(
        prev_value, next_value
    )
    return (
        daily_metrics.withColumn("known", when(col("date") <= cutoff, col("counter")))
        .withColumn("trusted_counter", when(is_outlier, None).otherwise(col("known")))
        .drop("known")
    )


def _next_week_increase(counter_col: str) -> Column:
    """Return the counter's increase over the next week, or null if a reading is missing or the counter decreased."""
    delta = F.max(counter_col).over(day_range_window(HORIZON_DAYS, HORIZON_DAYS)) - col(
        counter_col
    )
    return when(delta >= 0, delta)


def _has_multiple_labels(train_df: DataFrame) -> bool:
    """Return whether the training data has at least two distinct ``label`` values."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    return min_label != max_label


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit a linear model and return its score as a plain column expression."""
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*features)))
    )
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        lit(intercept),
    )
