"""Reference DuckDB queries that define each job's expected output for the tests.

Each query is a ``.sql`` file next to the job's code. None of them is designed to scale.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE_DIR / "sources" / "decoded_tables.sql"


def with_shared_views(query: str) -> str:
    """Wrap ``query`` with the shared views that decode the input tables."""
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def has_sql(name: str) -> bool:
    return any(_PACKAGE_DIR.rglob(f"{name}.sql"))


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` as a complete query over views named after the input tables."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return with_shared_views(path.read_text(encoding="utf-8"))
