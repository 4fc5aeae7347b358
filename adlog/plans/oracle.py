"""Reference SQL for the jobs, written independently of the Spark code.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect) what the job
returns, over the input tables registered as views under their table names.
Shared pieces live in ``sql/_<piece>.sql`` and are pulled in by a line
``-- @include <piece>``. Tests run both sides and compare rows.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"^-- @include (\w+)\s*$", re.MULTILINE)


def _expand(text: str, depth: int = 0) -> str:
    if depth > 8:
        raise ValueError("include nesting too deep")
    return _INCLUDE.sub(
        lambda m: _expand((SQL_DIR / f"_{m.group(1)}.sql").read_text(encoding="utf-8").rstrip(), depth + 1),
        text,
    )


def job_sql(name: str) -> str:
    """The reference SQL of one job, shared pieces expanded."""
    return _expand((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    return {p.stem: job_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
