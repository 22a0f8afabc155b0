"""Expected-result SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``NAME.sql`` computes the result of the job of the same name over the
review tables registered as views (``reviews``, ``stop_words``, ...).  Tests run
them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
