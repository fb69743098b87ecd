"""Statistical and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from wellspark.models import decline, gravity, next_year, profiles, survival
from wellspark.queries.report import production_summary
from wellspark.sources.tables import read_table


def decline_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decline curve per well and project next year's daily rate."""
    return decline.decline_curve_fit(production_summary(spark, data_dir))


def forecast_well_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each producing well's production in the latest year with a model trained on prior years."""
    return next_year.forecast_well_production(production_summary(spark, data_dir))


def predict_well_shut_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each producing well's shut-in probability in the latest year with a model trained on prior years."""
    return next_year.predict_well_shut_in(production_summary(spark, data_dir))


def impute_oil_gravity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute oil gravity for each well and formation from other wells."""
    return gravity.impute_oil_gravity(read_table(spark, data_dir, "production"))


def well_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wells into six clusters by their oil, gas and water production."""
    return profiles.well_profile_clusters(production_summary(spark, data_dir))


def well_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of wells that remain unplugged at each age."""
    return survival.well_survival_curve(read_table(spark, data_dir, "completions"))
