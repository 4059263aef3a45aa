"""DuckDB SQL that states what each report returns, for tests.

Each ``<report>.sql`` file beside this module is an independent statement of
one report over views named after the input tables. Tests run it in DuckDB
and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL, for every report that has one."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
