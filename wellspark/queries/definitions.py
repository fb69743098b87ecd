"""Reference definitions of the tabular jobs, written in DuckDB SQL over the source tables."""

from importlib.resources import files
from string import Template


def read_sql_definition(name: str) -> str:
    """Read ``sql/<name>.sql``, recursively inlining each ``$dependency`` as a subquery from the file of that name."""
    template = Template(
        files("wellspark.queries")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            dependency: f"({read_sql_definition(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
