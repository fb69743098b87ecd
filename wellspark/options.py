"""User configuration: report options and file naming for the yearly archives."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from wellspark.schemas import MEASURES, REQUIRED_COLUMNS, WELL_KEY_PARTS

FIRST_REPORT_YEAR = 1999
DEFAULT_YEARS = (2020, 2021, 2022, 2023)

# File names of the yearly archives published by the state; YYYY is a placeholder for the year.
ARCHIVE_TEMPLATE = "co YYYY Annual Production Summary-xp.zip"
ARCHIVE_TEMPLATE_OVERRIDES = {
    1999: "co YYYY Annual Production Summary-XP.zip",
    2000: "co YYYY Annual Production Summary-XP.zip",
}

# Production columns that the roll-up retains but does not sum.
NON_SUMMED_COLUMNS = ("api_num", "name", "operator_num", "prod_days")
DERIVED_COLUMNS = ("report_year", "boe_prod", "boed", "gor", "well_type")

COLUMN_LIST_FIELDS = (
    "production_keep",
    "production_fill",
    "completions_keep",
    "completions_fill",
)


@dataclass(frozen=True)
class ReportOptions:
    """Options for the annual well report, validated on creation. Column names are case-insensitive.

    Attributes:
        years: Years to report. The latest year's completions snapshot is joined to all of them.
        production_keep: Production columns to keep and deduplicate filings on.
        production_fill: Measures whose nulls are filled with 0. These are also the measures summed per well.
        completions_keep: Completion columns to join to the report and deduplicate completions on.
        completions_fill: Completion columns whose nulls are filled with their type's zero value.
        remove_co2_wells: Exclude wells without production days, since CO2 wells report none.
            The gas type itself is not checked.
    """

    years: Sequence[int] = DEFAULT_YEARS
    production_keep: Sequence[str] = (*NON_SUMMED_COLUMNS, *MEASURES)
    production_fill: Sequence[str] = MEASURES
    completions_keep: Sequence[str] = REQUIRED_COLUMNS["completions"]
    completions_fill: Sequence[str] = ("gas_type",)
    remove_co2_wells: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "years", validate_years(self.years))
        for option in COLUMN_LIST_FIELDS:
            columns = tuple(name.lower() for name in getattr(self, option))
            if len(set(columns)) < len(columns):
                raise ValueError(f"{option} names a column twice")
            object.__setattr__(self, option, columns)
        self._check(
            "production_fill",
            needs=("oil_prod", "gas_prod"),
            forbids=NON_SUMMED_COLUMNS,
        )
        self._check(
            "production_keep",
            needs=(*NON_SUMMED_COLUMNS, *self.production_fill),
            forbids=DERIVED_COLUMNS,
        )
        self._check(
            "completions_keep",
            needs=("api_num", *self.completions_fill),
            forbids=("report_year",),
        )

    def _check(self, option: str, needs: Sequence[str], forbids: Sequence[str]) -> None:
        columns = getattr(self, option)
        if missing := [name for name in needs if name not in columns]:
            raise ValueError(f"{option} must include {', '.join(missing)}")
        if disallowed := [name for name in forbids if name in columns]:
            raise ValueError(f"{option} must not include {', '.join(disallowed)}")

    @property
    def source_columns(self) -> dict[str, tuple[str, ...]]:
        """The columns this report requires from each source table."""
        non_key_columns = [
            name
            for name in self.production_keep
            if name not in ("api_num", *WELL_KEY_PARTS)
        ]
        return {
            "production": (*WELL_KEY_PARTS, *non_key_columns),
            "completions": tuple(self.completions_keep),
        }


@dataclass(frozen=True)
class ArchiveNaming:
    """File names of the yearly archives: a default template with per-year overrides."""

    template: str = ARCHIVE_TEMPLATE
    overrides: Mapping[int, str] = field(
        default_factory=ARCHIVE_TEMPLATE_OVERRIDES.copy
    )

    def __post_init__(self) -> None:
        if "YYYY" not in self.template:
            raise ValueError(
                f"the archive template {self.template!r} has no YYYY for the year"
            )
        for template in (self.template, *self.overrides.values()):
            if not template.endswith(".zip"):
                raise ValueError(
                    f"the archive template {template!r} does not end in .zip"
                )


def validate_years(years: Iterable[int]) -> tuple[int, ...]:
    """Return the years sorted and deduplicated. Raise ``ValueError`` if there are none or any is out of range."""
    sorted_years = tuple(sorted(set(years)))
    if not sorted_years:
        raise ValueError("at least one report year is needed")
    current_year = date.today().year
    if out_of_range := [
        year for year in sorted_years if not FIRST_REPORT_YEAR <= year <= current_year
    ]:
        raise ValueError(
            f"report years run from {FIRST_REPORT_YEAR} to {current_year}, got {out_of_range}"
        )
    return sorted_years


DEFAULT_OPTIONS = ReportOptions()
DEFAULT_NAMING = ArchiveNaming()
