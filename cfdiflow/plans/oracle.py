"""Reference SQL of jobs whose result plain SQL can state, one file per job
in ``sql/``, named after the job; tests compare each job with it."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
