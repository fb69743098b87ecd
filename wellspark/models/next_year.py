"""Predict next-year production and shut-in probability for producing wells.

Both models are linear in a few features of the well's history. They are fitted by iteratively reweighted least
squares (IRLS), which takes a few passes over the data and returns only a small matrix from each task.

Both jobs are backtests: they hold out the latest year, predict it from the previous year, and return the
predictions alongside the actual values.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.numeric import clamp, days_in_year, is_positive
from wellspark.functions.wells import is_well_formed_key
from wellspark.models import UNLIMITED_ITERATIONS
from wellspark.operators.cleaning import filter_identified_wells
from wellspark.plans.history import (
    well_year_window,
    next_year_value,
    previous_year_value,
)
from wellspark.workspace import materialize

# SQL feature expressions over the output of build_well_year_features. A log production difference above 1 (a factor
# of 2.7) is more likely a reporting error than a trend, so it is separated from the trend features.
FEATURES = {
    "level": "log_boe",
    "change": "greatest(least(from_last_year, 1), -1)",
    "drift": "greatest(least(from_norm, 1), -1)",
    "outlier": "greatest(from_norm - 1, 0)",
    # A partial production year is expected for a new well but indicates problems for an established one.
    "newcomer": "double(is_new)",
    "late_start": "if(is_new, -ln(uptime), 0)",
    "downtime": "if(is_new, 0, -ln(uptime))",
    "interruptions": "if(is_new, 0, sqrt(1 - uptime))",
    "unknown_days": "double(NOT has_days)",
    # A malformed key creates a spurious well that disappears the following year.
    "mistyped": "double(NOT has_sound_key)",
}

# Residuals below this are weighted as in ordinary least squares, which keeps the weights finite.
SMALL_RESIDUAL = 0.05
# IRLS stops once the relative improvement in mean absolute error falls below this value.
CONVERGENCE_TOLERANCE = 1e-3
RIDGE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature. Intercept-only if ``weights`` is empty."""

    intercept: float = 0.0
    weights: Sequence[float] = ()

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = (
            f"{weight!r}D * {name}" for name, weight in zip(FEATURES, self.weights)
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))


def build_well_year_features(summary_df: DataFrame) -> DataFrame:
    """Compute feature inputs, without look-ahead, and the target ``next_boe`` for each summary row."""
    log_boe = F.col("log_boe")
    prod_days = F.col("prod_days")
    lags = [F.lag(log_boe, offset).over(well_year_window()) for offset in (1, 2, 3)]
    # Median of the well's previous three years, or the lower value if only two are available.
    rolling_median = F.least(*(F.greatest(*pair) for pair in combinations(lags, 2)))
    return summary_df.withColumn(
        "log_boe", F.when(is_positive(F.col("boe_prod")), F.log1p("boe_prod"))
    ).select(
        "api_num",
        "report_year",
        "boe_prod",
        "log_boe",
        next_year_value("boe_prod").alias("next_boe"),
        F.min("report_year").over(well_year_window()).alias("first_year"),
        F.zeroifnull(log_boe - previous_year_value("log_boe")).alias("from_last_year"),
        F.zeroifnull(log_boe - rolling_median).alias("from_norm"),
        F.least(
            F.when(prod_days > 0, prod_days / days_in_year(F.col("report_year"))),
            F.lit(1.0),
        ).alias("uptime"),
        (prod_days > 0).eqNullSafe(True).alias("has_days"),
        is_well_formed_key(F.col("api_num")).alias("has_sound_key"),
    )


def fit_output_change(train_df: DataFrame) -> LinearModel:
    """Fit the year-over-year change in log production for wells that continue producing.

    Minimises absolute error for robustness to misreported volumes. Training starts from a zero-change baseline,
    which is also returned if there is no training data.
    """
    still_producing_df = train_df.filter(is_positive(F.col("next_boe")))
    labelled_df = still_producing_df.withColumn(
        "label", F.log1p("next_boe") - F.col("log_boe")
    )
    model = LinearModel()
    if labelled_df.isEmpty():
        return model
    mae = math.inf
    while True:
        residual = F.abs(F.col("label") - model.score())
        prev_mae = mae
        mae = labelled_df.agg(F.avg(residual)).first()[0]
        if not mae < prev_mae * (1 - CONVERGENCE_TOLERANCE):
            return model
        weighted_df = labelled_df.withColumn(
            "weight", 1 / F.greatest(residual, F.lit(SMALL_RESIDUAL))
        )
        model = _fit(weighted_df, family="gaussian", weightCol="weight")


def fit_shut_in_model(train_df: DataFrame) -> LinearModel:
    """Fit a logistic regression for shut-ins, falling back to smoothed constant log odds for single-class data."""
    shut_in_count, total_count = train_df.agg(
        F.count_if(_is_shut_in()), F.count("*")
    ).first()
    if shut_in_count in (0, total_count):
        return LinearModel(
            math.log((shut_in_count + 1) / (total_count - shut_in_count + 1))
        )
    labelled_df = train_df.withColumn("label", _is_shut_in().cast("double"))
    return _fit(labelled_df, family="binomial", tol=1e-3, maxIter=UNLIMITED_ITERATIONS)


def forecast_well_production(summary_df: DataFrame) -> DataFrame:
    """Forecast holdout-year production for wells that produced the previous year, assuming they keep producing."""
    train_df, test_df = _hold_out_last_year(summary_df)
    # Clamp to keep the forecast finite and non-negative, even for extreme reported volumes.
    log_forecast = clamp(F.col("log_boe") + fit_output_change(train_df).score(), 0, 700)
    return test_df.select(
        "api_num",
        F.col("boe_prod").alias("last_boe"),
        F.expm1(log_forecast).alias("forecast_boe"),
        F.col("next_boe").alias("actual_boe"),
    )


def predict_well_shut_in(summary_df: DataFrame) -> DataFrame:
    """Predict the holdout-year shut-in probability for wells that produced the previous year."""
    train_df, test_df = _hold_out_last_year(summary_df)
    probability = 1 / (1 + F.exp(-fit_shut_in_model(train_df).score()))
    return test_df.select(
        "api_num", probability.alias("stop_probability"), _is_shut_in().alias("stopped")
    )


def _hold_out_last_year(summary_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split producing well-years into train (target before the last year) and test (target in the last year) sets."""
    features_df = materialize(build_well_year_features(summary_df), "well-years")
    first_year, last_year = (
        year or 0
        for year in features_df.agg(F.min("report_year"), F.max("report_year")).first()
    )
    year = F.col("report_year")
    producing_df = (
        filter_identified_wells(features_df)
        .filter(F.col("log_boe").isNotNull())
        # Do not flag wells as new in the dataset's first year, since most of them predate the data.
        .withColumn("is_new", (year == F.col("first_year")) & (year > first_year))
        .selectExpr(
            "*", *(f"{expression} AS {name}" for name, expression in FEATURES.items())
        )
    )
    return producing_df.filter(year < last_year - 1), producing_df.filter(
        year == last_year - 1
    )


def _is_shut_in() -> Column:
    return ~is_positive(F.col("next_boe")).eqNullSafe(True)


def _fit(labelled_df: DataFrame, **glm_params: str | float) -> LinearModel:
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(regParam=RIDGE, **glm_params).fit(assembled_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist())
