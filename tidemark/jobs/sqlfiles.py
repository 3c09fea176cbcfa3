"""Expected-result SQL kept beside the jobs, one file per job, in DuckDB's dialect.

Each file states what its job returns over the source tables registered
as views under their table names.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(job: str) -> str:
    return (_HERE / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
