"""Well ownership: operator names, well transfers and operator succession."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wellspark.functions.text import normalize_label
from wellspark.functions.wells import gas_equivalent
from wellspark.operators.cleaning import filter_identified_wells
from wellspark.operators.graph import find_chain_ends
from wellspark.operators.joins import prepare_for_skew_join
from wellspark.operators.years import report_years
from wellspark.plans.history import well_year_window
from wellspark.workspace import materialize

BRIDGE_COMPONENTS = (
    "kept_before",
    "divested",
    "stopped",
    "kept",
    "acquired",
    "resumed",
    "new",
)


def operator_directory(rates: DataFrame) -> DataFrame:
    """Return one row per operator number, with its most frequent name from the latest year it reported one."""
    filings = rates.filter(F.col("operator_num").isNotNull()).withColumn(
        "name", F.nullif(normalize_label(F.col("name")), F.lit(""))
    )
    # Count filings by name and year, and by well, in a single pass. Each grouping set leaves the other's keys null.
    filing_counts = filings.groupingSets(
        [["operator_num", "report_year", "name"], ["operator_num", "api_num"]],
        "operator_num",
        "report_year",
        "name",
        "api_num",
    ).agg(F.count("*").alias("filings"))
    name_counts = filing_counts.groupBy("operator_num", "report_year", "name").agg(
        F.sum("filings").alias("filings"), F.count("api_num").alias("wells")
    )
    sort_key = F.when(
        F.col("name").isNotNull(),
        F.struct(-F.col("report_year"), -F.col("filings"), "name"),
    )
    return name_counts.groupBy("operator_num").agg(
        F.min_by("name", sort_key).alias("name"),
        F.count_distinct("name").alias("n_names"),
        F.min("report_year").alias("first_year"),
        F.max("report_year").alias("last_year"),
        F.sum("wells").alias("wells"),
    )


def operator_transfers(rates: DataFrame) -> DataFrame:
    """Find years in which a well's primary operator differs from that of its previous filing year."""
    return _primary_operators_by_year(rates).filter(
        F.col("from_operator") != F.col("to_operator")
    )


def operator_succession(rates: DataFrame) -> DataFrame:
    """Return each operator's direct successor and the final operator in its succession chain.

    The successor (``heir``) is the operator that took over the most wells after the predecessor's last year.
    """
    transitions = (
        _primary_operators_by_year(rates)
        .groupBy("report_year", "from_operator", "to_operator")
        .count()
    )
    transitions = materialize(transitions, "handovers")
    operators = transitions.groupBy(F.col("to_operator").alias("operator_num")).agg(
        F.max("report_year").alias("last_year")
    )
    successors = (
        transitions.withColumnRenamed("from_operator", "operator_num")
        .join(prepare_for_skew_join(operators), "operator_num")
        .filter(F.col("report_year") > F.col("last_year"))
        .groupBy("operator_num", "to_operator")
        .agg(F.sum("count").alias("wells"))
        .groupBy("operator_num")
        .agg(_min_id_with_max_score("to_operator", "wells").alias("heir"))
    )
    succession = materialize(
        operators.join(successors, "operator_num", "left"), "heirs"
    )
    chain_ends = find_chain_ends(
        succession.select(
            F.col("operator_num").alias("node"), F.col("heir").alias("next")
        )
    )
    return succession.join(
        chain_ends.toDF("operator_num", "final_operator", "hops"), "operator_num"
    )


def operator_output_bridge(rates: DataFrame) -> DataFrame:
    """Break down each operator's current and previous year's production by change in well ownership.

    The previous year splits into ``kept_before_boe``, ``divested_boe`` (now held by others) and ``stopped_boe``.
    The current year splits into ``kept_boe``, ``acquired_boe`` (held by others the previous year), ``resumed_boe``
    (last held before the previous year) and ``new_boe``. An operator holds a well in every year it files for it,
    so a well can have several operators. A year is included only if both it and the previous year have filings.
    """
    holdings = (
        rates.dropna(subset=["api_num", "operator_num"])
        .groupBy(
            "api_num",
            "operator_num",
            F.col("report_year").cast("long").alias("report_year"),
        )
        .agg(F.sum("boe_prod").alias("boe"))
    )
    holdings = materialize(holdings, "holdings")
    year = F.col("report_year")

    def is_held_at_offset(offset: int, window: WindowSpec) -> Column:
        return F.lead(year, offset).over(window) == year + offset

    well_years = (
        holdings.select("api_num", "report_year")
        .distinct()
        .withColumns(
            {
                "held_before": is_held_at_offset(-1, well_year_window()),
                "held_after": is_held_at_offset(1, well_year_window()),
                "is_new": F.lag(year).over(well_year_window()).isNull(),
            }
        )
    )
    holding_window = Window.partitionBy("api_num", "operator_num").orderBy(year)
    origin = (
        F.when(F.col("kept_before"), "kept")
        .when(F.col("held_before"), "acquired")
        .when(F.col("is_new"), "new")
    )
    outcome = (
        F.when(F.col("kept_after"), "kept_before")
        .when(F.col("held_after"), "divested")
        .otherwise("stopped")
    )
    # Emit each holding twice: as current-year production in its own year, and as previous-year production in the next.
    components = F.stack(
        F.lit(2), year, origin.otherwise("resumed"), year + 1, outcome
    ).alias("bridged_year", "part")
    years = report_years(holdings)
    return (
        holdings.withColumns(
            {
                "kept_before": is_held_at_offset(-1, holding_window),
                "kept_after": is_held_at_offset(1, holding_window),
            }
        )
        .join(well_years, ["api_num", "report_year"])
        .select("operator_num", "boe", components)
        .filter(
            F.col("bridged_year").isin(
                [report_year for report_year in years if report_year - 1 in years]
            )
        )
        .groupBy(F.col("bridged_year").cast("int").alias("report_year"), "operator_num")
        .agg(
            *(
                F.expr(f"sum(if(part = '{part}', boe, 0)) AS {part}_boe")
                for part in BRIDGE_COMPONENTS
            )
        )
    )


def _primary_operators_by_year(rates: DataFrame) -> DataFrame:
    """Return each well's primary (highest-producing) operator per year, with that of its previous filing year."""
    primary_operators = (
        filter_identified_wells(rates)
        .filter(F.col("operator_num").isNotNull())
        .groupBy("api_num", "report_year", "operator_num")
        .agg(
            F.sum(gas_equivalent(F.col("oil_prod"), F.col("gas_prod"))).alias("output")
        )
        .groupBy("api_num", "report_year")
        .agg(_min_id_with_max_score("operator_num", "output").alias("to_operator"))
    )
    return primary_operators.select(
        "api_num",
        "report_year",
        F.lag("report_year").over(well_year_window()).alias("previous_year"),
        F.lag("to_operator").over(well_year_window()).alias("from_operator"),
        "to_operator",
    )


def _min_id_with_max_score(id_col: str, score_col: str) -> Column:
    # Invert the ID instead of negating the score, so that a NaN score still ranks highest.
    return F.max_by(id_col, F.struct(score_col, F.bitwise_not(id_col)))
