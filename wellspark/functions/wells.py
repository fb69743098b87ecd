"""Oil and gas column expressions: API numbers, energy equivalents and well classification."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspark.functions.numeric import float_divide
from wellspark.functions.text import concat_strict, is_full_match, zero_pad

# API number format: the state code, then county, sequence and sidetrack numbers padded to these minimum widths.
STATE_CODE = "05"
COUNTY_WIDTH = 3
SEQUENCE_WIDTH = 5
SIDETRACK_WIDTH = 2

MCF_PER_BARREL = 6
PRODUCING_STATUS, PLUGGED_STATUS = "PR", "PA"
PLACEHOLDER_DATE = date(1900, 1, 1)

# Well types. The limits are inclusive upper bounds on the gas-oil ratio, in thousand cubic feet (Mcf) per barrel.
INACTIVE = "Inactive"
COAL_BED_METHANE = "Coal Bed Methane"
GAS_OIL_RATIO_LIMITS = {"Heavy Oil": 0.3, "Light Oil": 100, "Wet Gas": 1000}
DRY_GAS = "Dry Gas"


def surface_api_number(
    county: Column, sequence: Column, state: str = STATE_CODE
) -> Column:
    """Build the surface well API number ``SS-CCC-NNNNN``. Returns null if any component is null."""
    return concat_strict(
        "-",
        F.lit(state),
        zero_pad(county, COUNTY_WIDTH),
        zero_pad(sequence, SEQUENCE_WIDTH),
    )


def api_number(
    county: Column, sequence: Column, sidetrack: Column, state: str = STATE_CODE
) -> Column:
    """Build the wellbore API number ``SS-CCC-NNNNN-TT``. Returns null if any component is null."""
    return concat_strict(
        "-",
        surface_api_number(county, sequence, state),
        zero_pad(sidetrack, SIDETRACK_WIDTH),
    )


def is_well_formed_key(api_num: Column) -> Column:
    """Return whether all API number components are present, numeric and fully padded. Never returns null."""
    component_patterns = (
        f"[0-9]{{{width},}}"
        for width in (COUNTY_WIDTH, SEQUENCE_WIDTH, SIDETRACK_WIDTH)
    )
    return is_full_match(api_num, "-".join([STATE_CODE, *component_patterns]))


def barrels_oil_equivalent(oil: Column, gas: Column) -> Column:
    """Return the combined oil and gas volume in barrels of oil equivalent (BOE)."""
    return oil.cast("double") + gas.cast("double") / MCF_PER_BARREL


def gas_equivalent(oil: Column, gas: Column) -> Column:
    """Return oil plus gas in Mcf equivalent. Used for ranking: integer volumes stay integral, so ties are exact."""
    return MCF_PER_BARREL * oil + gas


def boe_per_day(boe: Column, days: Column) -> Column:
    """Return the daily BOE rate: null if ``days`` is null, and infinite or NaN if it is 0."""
    return float_divide(boe, days)


def gas_oil_ratio(gas: Column, oil: Column) -> Column:
    """Return the gas-oil ratio (GOR) in Mcf per barrel: infinite or NaN if ``oil`` is 0."""
    return float_divide(gas, oil)


def classify_well(boe: Column, oil: Column, gas: Column, gor: Column) -> Column:
    """Return the well type based on production totals and the gas-oil ratio."""
    well_type = F.when(boe == 0, INACTIVE).when(
        (oil == 0) & (gas > 0), COAL_BED_METHANE
    )
    for label, limit in GAS_OIL_RATIO_LIMITS.items():
        well_type = well_type.when(gor <= limit, label)
    return well_type.otherwise(DRY_GAS)


def has_production_days(days: Column) -> Column:
    """Return whether the production day count is non-null and non-zero. Never returns null."""
    return days.isNotNull() & (days != 0)


def is_placeholder_date(date_col: Column) -> Column:
    """Return whether a date is on or before the sentinel value that operators file for unknown dates."""
    return date_col <= F.lit(PLACEHOLDER_DATE)
