"""Data quality audits of the source data and of the report's simplifying assumptions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from wellspark.functions.numeric import days_in_year, sum_columns
from wellspark.functions.text import normalize_label, quoted
from wellspark.functions.wells import (
    barrels_oil_equivalent,
    classify_well,
    gas_oil_ratio,
    has_production_days,
)
from wellspark.operators.cleaning import (
    fill_null_zero,
    filter_identified_wells,
    with_api_number,
)
from wellspark.operators.rollup import (
    group_by_well,
    well_days,
    well_totals,
    with_oil_equivalent,
)
from wellspark.operators.years import (
    get_latest_snapshot,
    select_report_years,
    union_all,
)
from wellspark.options import DEFAULT_OPTIONS, DEFAULT_YEARS
from wellspark.plans.report import clean_completions


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and the numeric range per table, year and column."""
    return union_all(
        _profile_columns_of_type(df, data_type).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
        for data_type in dict.fromkeys(
            field.dataType for field in df.drop("report_year").schema
        )
    )


def _profile_columns_of_type(df: DataFrame, data_type: DataType) -> DataFrame:
    """Profile the columns of one type together, so they unpivot without casts and each is still read only once."""
    columns = [
        field.name
        for field in df.drop("report_year").schema
        if field.dataType == data_type
    ]
    numeric_expr = (
        "nanvl(double(value), NULL)"
        if isinstance(data_type, NumericType)
        else "double(NULL)"
    )
    return (
        df.unpivot("report_year", list(map(quoted, columns)), "column_name", "value")
        .groupBy("report_year", "column_name", "value")
        .count()
        .groupBy("report_year", "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr(f"min({numeric_expr}) AS min_value"),
            F.expr(f"max({numeric_expr}) AS max_value"),
        )
    )


def join_coverage(
    summary: DataFrame, completions: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Measure, per year, how many wells match the latest snapshot and how much join fan-out inflates the report."""
    completion_counts = (
        clean_completions(get_latest_snapshot(completions, years))
        .groupBy("api_num")
        .count()
    )
    n_matches = F.coalesce("count", F.lit(0))
    n_completions = F.coalesce(completion_counts.agg(F.sum("count")).scalar(), F.lit(0))
    return (
        select_report_years(summary, years)
        .join(completion_counts, "api_num", "left")
        .groupBy("report_year")
        .agg(
            F.count_if(n_matches == 0).alias("unmatched"),
            F.count_if(n_matches == 1).alias("matched_once"),
            F.count_if(n_matches > 1).alias("matched_often"),
            (n_completions - F.sum(n_matches)).alias("unused_completions"),
            F.sum("boe_prod").alias("boe_prod"),
            F.sum(F.col("boe_prod") * F.greatest(n_matches, F.lit(1))).alias(
                "joined_boe"
            ),
        )
    )


def co2_filter_audit(
    summary: DataFrame, completions: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Aggregate wells and volumes by whether the production-days filter drops them and whether they are CO2 wells."""
    co2_wells = (
        get_latest_snapshot(completions, years)
        .filter(F.upper("gas_type") == "CO2")
        .select("api_num", F.lit(True).alias("listed_as_co2"))
        .distinct()
    )
    return (
        select_report_years(summary, years)
        .join(co2_wells, "api_num", "left")
        .groupBy(
            "report_year",
            (~has_production_days(F.col("prod_days"))).alias("dropped"),
            F.col("listed_as_co2").isNotNull().alias("is_co2"),
        )
        .agg(F.count("*").alias("wells"), *sum_columns("oil_prod", "gas_prod"))
    )


def collapsed_formation_losses(production: DataFrame) -> DataFrame:
    """Compute the volumes lost per well and year when formations with identical values are deduplicated."""
    n_lost_rows = F.col("formations") - 1
    duplicate_groups = (
        filter_identified_wells(with_api_number(production))
        .groupBy("report_year", *DEFAULT_OPTIONS.production_keep)
        .agg(
            F.count_distinct(normalize_label(F.col("formation_code"))).alias(
                "formations"
            )
        )
        .filter(n_lost_rows > 0)
    )
    return group_by_well(
        with_oil_equivalent(fill_null_zero(duplicate_groups, ["oil_prod", "gas_prod"]))
    ).agg(
        F.sum(n_lost_rows).alias("lost_rows"),
        *(
            F.sum(n_lost_rows * F.col(f"{fluid}_prod")).alias(f"lost_{fluid}")
            for fluid in ("oil", "gas", "boe")
        ),
    )


def daily_rate_discrepancy(rates: DataFrame) -> DataFrame:
    """Compare the reported daily rate with two limiting cases for wells with multiple filings.

    ``boed_max_days`` assumes all formations produced on the same days. ``boed_summed_days`` assumes they
    produced on different days, capped at the number of days in the year.
    """
    positive_days = F.sum(F.when(F.col("prod_days") > 0, F.col("prod_days")))
    return (
        group_by_well(filter_identified_wells(rates))
        .agg(
            F.count("*").alias("n_filings"),
            well_days(),
            F.least(positive_days, days_in_year(F.col("report_year")))
            .cast("int")
            .alias("summed_days"),
            *well_totals(["boed", "boe_prod"]),
        )
        .filter((F.col("n_filings") > 1) & (F.col("prod_days") > 0))
        .withColumn("boed_max_days", F.col("boe_prod") / F.col("prod_days"))
        .withColumn("boed_summed_days", F.col("boe_prod") / F.col("summed_days"))
        .drop("boe_prod")
    )


def flared_gas_reclassification(summary: DataFrame) -> DataFrame:
    """Recompute each flaring well's gas-oil ratio and type with flared gas added to or subtracted from production."""

    def classify_scenario(name: str, gas: Column) -> tuple[Column, Column]:
        oil = F.col("oil_prod")
        ratio = gas_oil_ratio(gas, oil)
        well_type = classify_well(barrels_oil_equivalent(oil, gas), oil, gas, ratio)
        return ratio.alias(f"gor_{name}"), well_type.alias(f"type_{name}")

    produced = F.col("gas_prod")
    flared = F.col("flared_vented")
    return (
        filter_identified_wells(summary)
        .filter(flared != 0)
        .select(
            "report_year",
            "api_num",
            "gor",
            "well_type",
            *classify_scenario("added", produced + flared),
            *classify_scenario("removed", produced - flared),
        )
    )


def gas_balance(rates: DataFrame, tolerance_percent: float = 1) -> DataFrame:
    """Reconcile gas produced against sales, shrinkage, lease use and flaring per operator and year."""
    accounted_gas = (
        F.col("gas_sales")
        + F.col("gas_shrinkage")
        + F.col("gas_used_on_lease")
        + F.col("flared_vented")
    )
    discrepancy = F.abs(F.col("gas_prod") - accounted_gas)
    return rates.groupBy("report_year", "operator_num").agg(
        F.count("*").alias("n_filings"),
        F.count_if(100 * discrepancy > tolerance_percent * F.abs("gas_prod")).alias(
            "n_unbalanced"
        ),
        F.sum("gas_prod").alias("gas_prod"),
        F.sum(accounted_gas).alias("accounted_gas"),
        F.sum(discrepancy).alias("absolute_gap"),
    )
