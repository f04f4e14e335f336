"""Single-node reference SQL, in DuckDB's dialect, that defines job results under the default settings.

The files in ``sql/`` are the readable definition of each result, and the tests validate the Spark jobs
against them. A file may select from the input tables and from other files, by name.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def definition(name: str) -> str:
    """Return the complete reference query for the result ``name``."""
    return prepend_ctes((SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_ctes(sql: str) -> str:
    """Prepend the definitions that ``sql`` depends on as common table expressions."""
    ctes = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            path = SQL_FOLDER / f"{name}.sql"
            if name not in ctes and path.exists():
                body = path.read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = f"{name} AS (\n{body})"

    collect_dependencies(sql)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
        if ctes
        else sql
    )
