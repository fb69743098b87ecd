"""Per-well exponential decline curves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.numeric import is_positive
from wellspark.operators.cleaning import filter_identified_wells


def decline_curve_fit(summary_df: DataFrame, min_years: int = 4) -> DataFrame:
    """Fit a log-linear regression to each well's daily rate and forecast one year past its last producing year.

    Least squares has a closed-form solution, so all wells are fitted in a single aggregation.
    """
    log_rate = F.log("boe_prod") - F.log("prod_days")
    slope = F.regr_slope(log_rate, "report_year")
    first_year = F.min("report_year")
    last_year = F.max("report_year")

    def predict_rate(year: Column) -> Column:
        return F.exp(F.avg(log_rate) + slope * (year - F.avg("report_year")))

    return (
        filter_identified_wells(summary_df)
        .filter(is_positive(F.col("boe_prod")) & (F.col("prod_days") > 0))
        .groupBy("api_num")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            first_year.alias("first_year"),
            last_year.alias("last_year"),
            predict_rate(first_year).alias("initial_rate"),
            F.exp(slope).alias("yearly_factor"),
            predict_rate(last_year + 1).alias("next_rate"),
        )
        .filter(F.col("n_years") >= min_years)
    )
