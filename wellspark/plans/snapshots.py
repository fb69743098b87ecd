"""Change detection between successive completions snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.text import concat_true_condition_names
from wellspark.operators.cleaning import fill_null_zero, filter_identified_wells
from wellspark.operators.years import report_years, select_report_years, union_all
from wellspark.plans.directory import DETAIL_COLUMNS

# A set of years is encoded as a 64-bit bitmask, leaving the sign bit unused.
YEARS_PER_PASS = 63


def completions_snapshot_diff(completions: DataFrame) -> DataFrame:
    """Return the wells added, removed or changed in each snapshot, compared with the previous available one.

    A column has changed if the well's set of distinct values in it differs. These sets are never collected,
    since a well may have any number of rows. Instead, each value gets a bitmask of the years it appears in,
    and a change is detected wherever a value is added or removed. Most rows are identical from year to year
    and are deduplicated first, so each step processes less data.
    """
    years = report_years(completions)
    snapshots = fill_null_zero(filter_identified_wells(completions), ["gas_type"])
    batch_starts = range(0, max(len(years) - 1, 1), YEARS_PER_PASS - 1)
    return union_all(
        _diff_adjacent_years(snapshots, years[start : start + YEARS_PER_PASS])
        for start in batch_starts
    )


def _diff_adjacent_years(snapshots: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the changes between each pair of adjacent entries in ``years``."""
    all_years = F.lit(list(years)).cast("array<int>")

    def is_year_bit_set(mask_col: str, lag: int = 0) -> Column:
        return F.getbit(mask_col, F.greatest(F.col("position") - lag, F.lit(0))) == 1

    in_current = is_year_bit_set("years")
    in_previous = is_year_bit_set("years", lag=1)
    changed_columns = F.when(
        in_current & in_previous,
        concat_true_condition_names(
            {name: is_year_bit_set(name) for name in sorted(DETAIL_COLUMNS)}
        ),
    )
    change_type = (
        F.when(in_current & ~in_previous, "added")
        .when(in_previous & ~in_current, "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        _build_year_bitmasks(select_report_years(snapshots, years), all_years)
        .select("*", F.posexplode(all_years).alias("position", "report_year"))
        .filter(F.col("position") > 0)
        .select(
            "report_year",
            "api_num",
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
        )
        .filter(F.col("change").isNotNull())
    )


def _build_year_bitmasks(snapshots: DataFrame, all_years: Column) -> DataFrame:
    """Build bitmasks of the ``years`` each well appears in and, per detail column, the years its values changed.

    Bit n of a mask represents the year at index n of ``all_years``.
    """
    position = F.array_position(all_years, F.col("report_year")).cast("int") - 1
    year_bit = F.call_function("shiftleft", F.lit(1).cast("long"), position)
    row_masks = snapshots.groupBy("api_num", *DETAIL_COLUMNS).agg(
        F.bit_or(year_bit).alias("years")
    )
    value_masks = row_masks.groupingSets(
        [["api_num", name] for name in DETAIL_COLUMNS], "api_num", *DETAIL_COLUMNS
    ).agg(
        F.bit_or("years").alias("years"),
        *(F.expr(f"grouping({name}) = 0 AS is_{name}") for name in DETAIL_COLUMNS),
    )
    return (
        value_masks.withColumn(
            "came_or_went", F.col("years").bitwiseXOR(F.shiftleft("years", 1))
        )
        .groupBy("api_num")
        .agg(
            F.bit_or("years").alias("years"),
            *(
                F.expr(f"bit_or(came_or_went) FILTER (WHERE is_{name}) AS {name}")
                for name in DETAIL_COLUMNS
            ),
        )
    )
