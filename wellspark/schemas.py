"""Schemas of the source tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Measure columns of a production filing, in report order. Gas is in thousand cubic feet, liquids in barrels.
MEASURES = (
    "gas_btu_sales",
    "gas_sales",
    "gas_shrinkage",
    "gas_used_on_lease",
    "flared_vented",
    "oil_adjustment",
    "oil_gravity",
    "oil_sales",
    "gas_prod",
    "oil_prod",
    "water_prod",
)

# The two tables in each yearly database. Neither has a year column; the year comes from the archive file name.
DATABASE_TABLES: dict[str, dict[str, DataType]] = {
    "production": {
        "api_county_code": StringType(),
        "api_seq_num": StringType(),
        "sidetrack_num": StringType(),
        "formation_code": StringType(),
        "name": StringType(),
        "operator_num": LongType(),
        "prod_days": IntegerType(),
        **dict.fromkeys(MEASURES, DoubleType()),
    },
    "completions": {
        "facility_name": StringType(),
        "facility_num": StringType(),
        "well_name": StringType(),
        "api_num": StringType(),
        "well_bore_status": StringType(),
        "county": StringType(),
        "lat": DoubleType(),
        "long": DoubleType(),
        "first_prod_date": DateType(),
        "gas_type": StringType(),
        "formation_code": StringType(),
    },
}
OPTIONAL_COLUMNS = ("formation_code",)
REQUIRED_COLUMNS = {
    table: tuple(name for name in columns if name not in OPTIONAL_COLUMNS)
    for table, columns in DATABASE_TABLES.items()
}
WELL_KEY_PARTS = ("api_county_code", "api_seq_num", "sidetrack_num")


def yearly_schema(table: str) -> StructType:
    """Return a database table's schema with a leading ``report_year`` column, for data unioned across years."""
    return build_schema(report_year=IntegerType(), **DATABASE_TABLES[table])


PRODUCTION = yearly_schema("production")
COMPLETIONS = yearly_schema("completions")
PRODUCTION_REISSUES = build_schema(
    report_year=IntegerType(),
    issued_at=TimestampNTZType(),
    **DATABASE_TABLES["production"]
)
REFRESH_RUNS = build_schema(
    run_id=LongType(),
    feed_id=LongType(),
    started_at=TimestampNTZType(),
    report_years=ArrayType(IntegerType()),
    with_transform=BooleanType(),
    remove_co2_wells=BooleanType(),
)
ARCHIVES = build_schema(
    run_id=LongType(),
    file_name=StringType(),
    fetched_at=TimestampNTZType(),
    content=BinaryType(),
)
