"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<job>.sql`` file computes the same result as the job of that name
over the same tables registered as views under their table names.  Tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tidemark.jobs") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in folder.iterdir() if f.name.endswith(".sql")}
