"""Reference definitions of each query in plain DuckDB SQL, not optimized for scale.

The files in ``sql/`` document the queries, and the tests validate the Spark jobs against them. They
read the tables of a data directory by name, and ``{{name}}`` is a placeholder for the query in
another file. Surrogate keys are omitted wherever their values are unspecified.
"""

from __future__ import annotations

import re
from importlib.resources import files


def get_definition_sql(name: str) -> str:
    """Return a definition's SQL with its placeholders recursively expanded into subqueries."""
    template = (
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{get_definition_sql(match[1])}\n)",
        template,
    )
