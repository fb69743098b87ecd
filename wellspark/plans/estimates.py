"""Approximate aggregates based on mergeable sketches, whose size does not grow with the number of wells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.numeric import is_positive
from wellspark.operators.cleaning import (
    fill_null_zero,
    filter_identified_wells,
    with_api_number,
)
from wellspark.operators.rollup import with_oil_equivalent

# 2^14 HyperLogLog buckets have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_producing_wells(production: DataFrame) -> DataFrame:
    """Estimate each operator's number of distinct producing wells, per year and cumulatively.

    HyperLogLog sketches ignore duplicates, so the filings need no deduplication and only sketches are shuffled.
    """
    filings = with_oil_equivalent(
        fill_null_zero(with_api_number(production), ["oil_prod", "gas_prod"])
    )
    cumulative_window = Window.partitionBy("operator_num").orderBy("report_year")
    return (
        filter_identified_wells(filings)
        .filter(F.col("operator_num").isNotNull() & is_positive(F.col("boe_prod")))
        .groupBy("operator_num", "report_year")
        .agg(F.hll_sketch_agg("api_num", HLL_LG_CONFIG_K).alias("wells"))
        .select(
            "operator_num",
            "report_year",
            F.hll_sketch_estimate("wells").alias("wells_in_year"),
            F.hll_sketch_estimate(
                F.hll_union_agg("wells").over(cumulative_window)
            ).alias("wells_to_date"),
        )
    )


def approx_rate_quantiles(summary: DataFrame) -> DataFrame:
    """Estimate quantiles of the finite, positive daily rates per year and well type."""
    quantiles = F.percentile_approx("boed", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_identified_wells(summary)
        .filter(is_positive(F.col("boed")))
        .groupBy("report_year", "well_type")
        .agg(
            F.count("*").alias("wells"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
