"""Reference DuckDB SQL for the standard jobs, used to test the Spark implementations.

Each file in `sql/` defines one result as simply as possible, without optimizing for scale. A directive such as
`-- uses: trips` declares the other files it depends on and reads as tables.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def _resolve_dependencies(name: str) -> dict[str, str]:
    query = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    resolved: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for dependency in line.split(", "):
            resolved |= _resolve_dependencies(dependency)
    return resolved | {name: query}


def sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
