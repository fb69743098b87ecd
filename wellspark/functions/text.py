"""String column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal typed as ``array<string>``, even when it is empty."""
    literals = ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return F.expr(f"CAST(array({literals}) AS array<string>)")


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad with zeros, keeping a minus sign in front.

    Unlike ``lpad``, this never truncates. Truncation would cause key collisions between different wells.
    """
    text = value.cast("string")
    zeros = F.repeat(F.lit("0"), width - F.length(text))
    insert_position = F.when(text.startswith("-"), 2).otherwise(1)
    return F.overlay(text, zeros, insert_position, 0)


def concat_strict(separator: str, first: Column, *others: Column) -> Column:
    """Concatenate columns with a separator. Returns null if any input is null, whereas ``concat_ws`` skips nulls."""
    return F.concat(
        first, *(expr for column in others for expr in (F.lit(separator), column))
    )


def normalize_label(text: Column) -> Column:
    """Trim and uppercase a string so that variants of the same name or code compare equal."""
    return F.upper(F.trim(text))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression. Never returns null."""
    # Use \z because $ also matches before a trailing newline.
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in input order, or an empty string if none are true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def base_name(path: Column) -> Column:
    """Return the last component of a path, treating both slashes and backslashes as separators."""
    return F.substring_index(F.substring_index(path, "/", -1), "\\", -1)
