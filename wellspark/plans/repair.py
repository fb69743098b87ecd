"""Repairs for data entry errors in completions where the intended value is unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.geo import has_valid_coordinates
from wellspark.functions.text import is_full_match, concat_true_condition_names
from wellspark.functions.wells import STATE_CODE, api_number, is_placeholder_date
from wellspark.operators.joins import prepare_for_skew_join
from wellspark.operators.years import last_report_year

# Maximum number of years after the latest snapshot for a planned first production date to be plausible.
PLANNING_YEARS = 25


def repair_completions(completions: DataFrame) -> DataFrame:
    """Return all rows, corrected where possible, with the applied fixes listed in ``repairs`` (empty if none).

    - ``key``: the well key had surrounding spaces, no dashes or no padding. A missing sidetrack number is not inferred.
    - ``location``: latitude and longitude were swapped, or the longitude lacked its minus sign.
    - ``date``: the first production date was a placeholder (set to null) or 100 years too late. A century error is
      assumed only if the date is beyond the planning horizon, or another row for the well has the earlier date.
    """
    first_prod_date = F.col("first_prod_date")
    century_earlier = F.col("_earlier")
    max_year = last_report_year(completions).cast("long") + PLANNING_YEARS
    keyed = completions.withColumns(
        {
            "_key": _repair_well_key(),
            "_earlier": F.add_months(first_prod_date, -100 * 12),
        }
    )
    # Only dates this old are needed to confirm a century error, which keeps the lookup small.
    old_dates = keyed.filter(
        ~is_placeholder_date(first_prod_date)
        & (F.year(first_prod_date) + 100 <= max_year)
    )
    date_lookup = old_dates.select(
        "_key", first_prod_date.alias("_earlier"), F.lit(True).alias("_confirmed")
    ).distinct()
    is_shift_candidate = (
        F.year(first_prod_date) - F.col("report_year").cast("long")
    ).between(2, 101)
    is_century_error = is_shift_candidate & (
        (F.year(first_prod_date) > max_year) | F.col("_confirmed")
    )
    repaired_date = (
        F.when(is_placeholder_date(first_prod_date), None)
        .when(is_century_error, century_earlier)
        .otherwise(first_prod_date)
    )
    repair_conditions = {
        "key": F.col("_key") != F.col("api_num"),
        "location": F.col("_place").isNotNull(),
        "date": ~repaired_date.eqNullSafe(first_prod_date),
    }
    repaired_columns = {
        "repairs": concat_true_condition_names(repair_conditions),
        "api_num": F.col("_key"),
        "lat": F.coalesce("_place.lat", "lat"),
        "long": F.coalesce("_place.long", "long"),
        "first_prod_date": repaired_date,
    }
    return (
        keyed.join(prepare_for_skew_join(date_lookup), ["_key", "_earlier"], "left")
        .withColumn("_place", _repair_coordinates())
        .withColumns(repaired_columns)
        .select(*completions.drop("repairs").columns, "repairs")
    )


def _repair_well_key() -> Column:
    undashed_pattern = rf"\A{STATE_CODE}([0-9]{{3}})([0-9]{{5,}})([0-9]{{2}})\z"
    key = F.regexp_replace(
        F.trim("api_num"), undashed_pattern, f"{STATE_CODE}-$1-$2-$3"
    )
    padded_key = api_number(
        *(F.split_part(key, F.lit("-"), F.lit(part)) for part in (2, 3, 4))
    )
    return F.when(is_full_match(key, STATE_CODE + "-[0-9]+" * 3), padded_key).otherwise(
        F.col("api_num")
    )


def _repair_coordinates() -> Column:
    """Return the corrected coordinates, or null if they are already valid or cannot be repaired."""
    lat, long = F.col("lat"), F.col("long")
    candidates = ((long, lat), (lat, -long), (long, -lat))
    return F.coalesce(
        *(
            F.when(
                has_valid_coordinates(y, x), F.struct(y.alias("lat"), x.alias("long"))
            )
            for y, x in candidates
        )
    )
