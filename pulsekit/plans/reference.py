"""Plain SQL statements of what some queries return, for cross-checking.

Each ``sql/<query>.sql`` file states one query's result in standard SQL over
the four tables registered under their own names (``hr_exports``,
``hr_workouts``, ``hr_samples``, ``hr_zones``). They are written for DuckDB
and serve as an independent check of the Spark plans; they are not used to
compute anything.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference statement of query ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()
