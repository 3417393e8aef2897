"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module computes the same result as the
query of that name over the tables registered as views under their own names;
the tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
