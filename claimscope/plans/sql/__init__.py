"""DuckDB SQL that states what several jobs return, used to test them.

Each ``<name>.sql`` file is one query over views named after the raw book
tables (``customers``, ``policies``, ``claims``, ``fraud_detection``,
``training_rows``); the file name is the job it describes.  A query that names
a file of ``shared/`` in its second line continues that file's statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


FOLLOWS = "-- Follows "


def _statement(path: Path) -> str:
    comment, *rest = path.read_text().splitlines()
    if rest and rest[0].startswith(FOLLOWS):
        rest[0] = (SQL_DIR / rest[0].removeprefix(FOLLOWS)).read_text()
    return "\n".join([comment, *rest])


def oracle_queries() -> dict[str, str]:
    """Every query in this folder, keyed by file name without ``.sql``."""
    return {p.stem: _statement(p) for p in sorted(SQL_DIR.glob("*.sql"))}
