"""Load the DuckDB reference SQL that defines each query's expected result.

Each statement lives in the `sql` folder next to its query and is written for clarity rather than scale, so
it checks the Spark job independently. The directive `-- uses: a, b` lists other statements it reads as tables.
The directive `-- c is d with: a as t` defines `c` as the result of statement `d` with table `t` replaced by `a`.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_VARIANT_PATTERN = re.compile(r"^-- (\w+) is (\w+) with: (.+)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
    }


def load_statement(name: str) -> str:
    """Return the SQL statement `name` with its dependencies prepended as common table expressions."""
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text()
            for dependencies in _USES_PATTERN.findall(sql):
                for dependency in dependencies.split(","):
                    add_cte(dependency.strip())
            for variant, original, substitutions in _VARIANT_PATTERN.findall(sql):
                override_ctes = re.sub(
                    r"(\w+) as (\w+)", r"\2 AS (FROM \1)", substitutions
                )
                ctes[variant] = (
                    f"WITH {override_ctes} FROM ({load_statement(original)})"
                )
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
