"""Column expression helpers shared across operators."""

import json
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the named string column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or inside loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Return the sum of an array as ``data_type``, or 0 if the array is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams. ``words`` must be a column reference or a value bound by :func:`let`."""
    starts = index_range(F.size(words) - (n - 1))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", *(words[start + k] for k in range(n)))
    )


def nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal via JSON, since ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def with_fixed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated once. With plain ``withColumn``, a downstream filter would recompute it."""
    return rows.withColumn(name, F.explode(F.array(value)))


def unpack_row(rows: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into top-level columns and add ``new_columns``, replacing fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with their intermediate columns.
    """
    row = reduce(
        lambda struct, field: struct.withField(*field),
        new_columns.items(),
        F.col("row"),
    )
    return rows.select(row.alias("row")).select("row.*")
