"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file reads the staged feeds as tables named after their
files (``export_events``, ``event_types``, ...) and returns the rows the job of
the same name returns. Tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
