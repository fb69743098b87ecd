"""Year-over-year production and status history of wells.

Every window here runs on data already aggregated to one row per well and year, so partition size is bounded
by the number of years, regardless of how many filings a well has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wellspark.functions.numeric import is_positive, safe_ratio
from wellspark.functions.text import normalize_label
from wellspark.functions.wells import INACTIVE, PRODUCING_STATUS
from wellspark.operators.cleaning import filter_identified_wells, with_api_number
from wellspark.operators.years import last_report_year, union_all
from wellspark.plans.directory import with_well_details

ABSENT = "Absent"


def well_year_window() -> WindowSpec:
    """Return a window partitioned by well and ordered by report year."""
    return Window.partitionBy("api_num").orderBy("report_year")


def previous_year_value(col_name: str) -> Column:
    """Return the well's value in the previous calendar year, or null if it has no row for that year."""
    window = well_year_window()
    return F.when(
        F.lag("report_year").over(window) + 1 == F.col("report_year"),
        F.lag(col_name).over(window),
    )


def next_year_value(col_name: str) -> Column:
    """Return the well's value in the next calendar year, or null if it has no row for that year."""
    window = well_year_window()
    return F.when(
        F.lead("report_year").over(window) - 1 == F.col("report_year"),
        F.lead(col_name).over(window),
    )


def _streak_start_year(col_name: str) -> Column:
    """Return the first year of the well's current run of consecutive years with the same value."""
    is_streak_start = ~previous_year_value(col_name).eqNullSafe(F.col(col_name))
    return F.max(F.when(is_streak_start, F.col("report_year"))).over(well_year_window())


def well_production_history(summary: DataFrame) -> DataFrame:
    """Return each well's annual production with its year-over-year ratio, cumulative totals and running peak."""
    previous_boe = previous_year_value("boe_prod")
    return filter_identified_wells(summary).select(
        "api_num",
        "report_year",
        "boe_prod",
        previous_boe.alias("previous_boe"),
        safe_ratio(F.col("boe_prod"), previous_boe).alias("boe_ratio"),
        F.sum("oil_prod").over(well_year_window()).alias("cum_oil"),
        F.sum("gas_prod").over(well_year_window()).alias("cum_gas"),
        F.max("boe_prod").over(well_year_window()).alias("peak_boe"),
    )


def well_type_transitions(summary: DataFrame) -> DataFrame:
    """Count well type transitions between consecutive years, including wells that appear or disappear."""
    year = F.col("report_year")
    well_type = F.col("well_type")
    incoming = F.struct(year, F.coalesce("type_before", F.lit(ABSENT)), well_type)
    outgoing = F.when(
        F.isnull("type_after"), F.struct(year + 1, well_type, F.lit(ABSENT))
    )
    schema = "struct<report_year: int, from_type: string, to_type: string>"
    # Rows with a null key are not counted as wells, but they still mark their year as having filings.
    transitions = (
        summary.withColumns(
            {
                "type_before": previous_year_value("well_type"),
                "type_after": next_year_value("well_type"),
            }
        )
        .select(
            "api_num",
            F.inline(
                F.array_compact(F.array(incoming.cast(schema), outgoing.cast(schema)))
            ),
        )
        .groupBy("report_year", "from_type", "to_type")
        .agg(F.count("api_num").alias("wells"))
    )
    # Keep a year only if both it and the previous year have filings. Each partition has just one row per type pair.
    year_window = Window.partitionBy("report_year")
    has_previous, has_current = (
        F.bool_or(F.col(name) != ABSENT).over(year_window)
        for name in ("from_type", "to_type")
    )
    return (
        transitions.withColumn("comparable", has_previous & has_current)
        .filter(F.col("comparable") & (F.col("wells") > 0))
        .drop("comparable")
    )


def idle_well_spells(summary: DataFrame, completions: DataFrame) -> DataFrame:
    """Return each period of consecutive inactive years, with the year the well resumed and its last known status."""
    is_idle = F.col("well_type") == INACTIVE
    forward_window = well_year_window().rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    idle_periods = (
        filter_identified_wells(summary)
        .withColumn("from_year", _streak_start_year("well_type"))
        .withColumn(
            "resumed_year",
            F.min(F.when(~is_idle, F.col("report_year"))).over(forward_window),
        )
        .filter(is_idle)
        .groupBy("api_num", "from_year")
        .agg(
            F.max("report_year").alias("to_year"),
            F.count("*").cast("int").alias("n_years"),
            F.min("resumed_year").alias("resumed_year"),
        )
    )
    return with_well_details(idle_periods, completions, "well_bore_status")


def well_status_history(completions: DataFrame) -> DataFrame:
    """Return the periods of consecutive years in which a well had the same set of statuses (SCD Type 2)."""
    statuses = F.array_join(
        F.sort_array(F.collect_set(F.upper("well_bore_status"))), ","
    )
    return (
        filter_identified_wells(completions)
        .groupBy("api_num", "report_year")
        .agg(statuses.alias("status"))
        .withColumn("from_year", _streak_start_year("status"))
        .groupBy("api_num", "from_year", "status")
        .agg(F.max("report_year").alias("to_year"))
        .select(
            "api_num",
            "from_year",
            "to_year",
            "status",
            (F.col("to_year") == last_report_year(completions)).alias("is_current"),
        )
    )


def missing_filings(production: DataFrame, completions: DataFrame) -> DataFrame:
    """Find years in which a well is listed as producing but has no filing, with its last filing year and operator.

    The annual report cannot reveal these gaps because it treats such wells as having no production.
    """
    filings = with_api_number(production).select(
        "api_num", "report_year", "operator_num", F.lit(True).alias("filed")
    )
    is_producing = normalize_label(F.col("well_bore_status")) == PRODUCING_STATUS
    producing_wells = completions.filter(is_producing).select(
        "api_num", "report_year", F.lit(False).alias("filed")
    )
    filing = F.struct(
        F.col("report_year").alias("last_filed_year"),
        F.col("operator_num").alias("last_operator_num"),
    )
    return (
        filter_identified_wells(union_all([filings, producing_wells]))
        .groupBy("api_num", "report_year")
        .agg(
            F.bool_or("filed").alias("filed"),
            F.min("operator_num").alias("operator_num"),
        )
        .withColumn(
            "last_filing",
            F.last(F.when(F.col("filed"), filing), ignorenulls=True).over(
                well_year_window()
            ),
        )
        .filter(~F.col("filed"))
        .select("report_year", "api_num", "last_filing.*")
    )


def production_spikes(
    summary: DataFrame, factor: float = 20, min_years: int = 5
) -> DataFrame:
    """Find years in which a well's daily gas rate exceeds ``factor`` times its median, e.g. due to a unit error."""
    well_window = Window.partitionBy("api_num")
    return (
        filter_identified_wells(summary)
        .filter(is_positive(F.col("gas_prod")) & (F.col("prod_days") > 0))
        .select(
            "api_num",
            "report_year",
            (F.col("gas_prod") / F.col("prod_days")).alias("gas_rate"),
        )
        .withColumns(
            {
                "median_rate": F.median("gas_rate").over(well_window),
                "n_years": F.count("*").over(well_window),
            }
        )
        .filter(
            (F.col("n_years") >= min_years)
            & (F.col("gas_rate") > factor * F.col("median_rate"))
        )
        .drop("n_years")
    )
