"""Data quality rules that quarantine invalid rows, with failure reasons, before they distort a report."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.geo import has_valid_coordinates
from wellspark.functions.numeric import days_in_year
from wellspark.functions.text import (
    concat_strict,
    is_full_match,
    concat_true_condition_names,
)
from wellspark.functions.wells import is_placeholder_date, is_well_formed_key
from wellspark.schemas import WELL_KEY_PARTS


class ValidationResult(NamedTuple):
    """Stored validation output. Every input row is in exactly one of the two DataFrames."""

    accepted: DataFrame
    quarantined: DataFrame


def production_validation_rules() -> dict[str, Column]:
    """Return the failure conditions for filings, keyed by rule name. A null result counts as a pass."""
    days, oil, gas, water = map(
        F.col, ("prod_days", "oil_prod", "gas_prod", "water_prod")
    )
    key = concat_strict("-", *map(F.col, WELL_KEY_PARTS))
    return {
        "bad_key": ~is_full_match(key, "[0-9]+-[0-9]+-[0-9]+"),
        "no_operator": F.isnull("operator_num"),
        "bad_days": (days < 0) | (days > days_in_year(F.col("report_year"))),
        "volume_without_days": (days.isNull() | (days == 0))
        & ((oil != 0) | (gas != 0)),
        "negative_volume": (oil < 0) | (gas < 0) | (water < 0),
    }


def completion_validation_rules() -> dict[str, Column]:
    """Return the failure conditions for completions, keyed by rule name. A null result counts as a pass."""
    first_prod_date = F.col("first_prod_date")
    return {
        "bad_key": ~is_well_formed_key(F.col("api_num")),
        "bad_location": ~has_valid_coordinates(F.col("lat"), F.col("long")),
        # A snapshot is taken during the following year, so it can include wells that started producing in that year.
        "bad_date": is_placeholder_date(first_prod_date)
        | (F.year(first_prod_date) - 1 > F.col("report_year")),
    }


def with_failure_reasons(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``reasons`` column with the comma-separated names of the failed rules (empty for valid rows)."""
    return df.withColumn("reasons", concat_true_condition_names(rules))


def validate_and_quarantine(
    df: DataFrame, rules: Mapping[str, Column], output_dir: str
) -> ValidationResult:
    """Write each row to ``verdict=accepted`` or ``verdict=quarantined`` in a new directory, partitioned by year.

    A single scan and commit keeps the two outputs consistent.
    """
    validated = with_failure_reasons(df, rules).withColumn(
        "verdict", F.when(F.col("reasons") == "", "accepted").otherwise("quarantined")
    )
    validated.write.partitionBy("verdict", "report_year").parquet(output_dir)
    stored = df.sparkSession.read.schema(validated.schema).parquet(output_dir)
    return ValidationResult(
        accepted=stored.filter(F.col("verdict") == "accepted").select(*df.columns),
        quarantined=stored.filter(F.col("verdict") == "quarantined").select(
            *df.columns, "reasons"
        ),
    )
