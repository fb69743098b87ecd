"""Roll up filings to wells: energy equivalents, per-well aggregates and classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wellspark.functions.text import quoted
from wellspark.functions.wells import (
    barrels_oil_equivalent,
    boe_per_day,
    classify_well,
    gas_oil_ratio,
)


def with_oil_equivalent(rows: DataFrame) -> DataFrame:
    """Add ``boe_prod`` to rows with oil and gas volumes."""
    return rows.withColumn(
        "boe_prod", barrels_oil_equivalent(F.col("oil_prod"), F.col("gas_prod"))
    )


def with_daily_rate(rows: DataFrame) -> DataFrame:
    """Add ``boed`` to rows with ``boe_prod`` and production days."""
    return rows.withColumn("boed", boe_per_day(F.col("boe_prod"), F.col("prod_days")))


def with_classification(totals: DataFrame, type_column: str = "well_type") -> DataFrame:
    """Add the gas-oil ratio ``gor`` and the well type to the totals of a well or a group of wells."""
    oil, gas = F.col("oil_prod"), F.col("gas_prod")
    return totals.withColumn("gor", gas_oil_ratio(gas, oil)).withColumn(
        type_column, classify_well(F.col("boe_prod"), oil, gas, F.col("gor"))
    )


def group_by_well(filings: DataFrame, scope: Sequence[str] = ()) -> GroupedData:
    """Group by year and well within ``scope``. Filings with a null ``api_num`` form one group per year."""
    return filings.groupBy(*scope, "report_year", "api_num")


def well_totals(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that sum each measure, defaulting to 0 if all values are null."""
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in map(quoted, measures)
    ]


def well_operator() -> list[Column]:
    """Return aggregate expressions that take ``name`` and ``operator_num`` from the same filing.

    Selects the first filing by operator number, then name, nulls last, so the result is independent of row order.
    """
    first_row = first_in_order(["operator_num", "name"])
    return [first_row[name].alias(name) for name in ("name", "operator_num")]


def well_days() -> Column:
    """Aggregate a well's production days as the maximum across formations, since they produce concurrently."""
    return F.max("prod_days").alias("prod_days")


def first_in_order(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of ``columns`` from the first row when sorted by them, nulls last."""
    fields = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return F.expr(f"min(struct({fields}))")
