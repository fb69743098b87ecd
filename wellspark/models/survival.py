"""Survival analysis of the time until wells are plugged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.text import normalize_label
from wellspark.functions.wells import PLUGGED_STATUS, is_placeholder_date
from wellspark.operators.cleaning import filter_identified_wells
from wellspark.plans.history import well_year_window


def well_survival_curve(completions_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve by well age, with at-risk and plugged counts.

    A well is at risk only in years when it appears in a snapshot, from its second appearance up to and including
    the first that reports it as plugged. This handles both left truncation (wells that predate their first snapshot)
    and right censoring (wells not yet plugged). Age is measured from the earliest first production date in the
    well's latest snapshot.
    """
    year = F.col("report_year")
    is_plugged = F.col("is_plugged")
    well_years_df = (
        filter_identified_wells(completions_df)
        .groupBy("api_num", "report_year")
        .agg(
            F.bool_or(
                normalize_label(F.col("well_bore_status")).eqNullSafe(PLUGGED_STATUS)
            ).alias("is_plugged"),
            F.min("first_prod_date").alias("started"),
        )
    )
    full_history_window = well_year_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Null in a well's first year, so the filter below excludes that year.
    is_at_risk = ~F.bool_or(is_plugged).over(
        well_year_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    age_counts_df = (
        well_years_df.withColumns(
            {
                "started": F.last("started").over(full_history_window),
                "still_open": is_at_risk,
            }
        )
        .filter(
            F.col("still_open")
            & ~is_placeholder_date(F.col("started"))
            & (year >= F.year("started"))
        )
        .groupBy((year - F.year("started")).alias("age_years"))
        .agg(F.count("*").alias("at_risk"), F.count_if(is_plugged).alias("plugged"))
    )
    # An unpartitioned window is safe here because there is only one row per age.
    survival = F.product(1 - F.col("plugged") / F.col("at_risk")).over(
        Window.orderBy("age_years")
    )
    return age_counts_df.withColumn("survival", survival)
