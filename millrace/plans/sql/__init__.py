"""DuckDB SQL stating what each job returns, over views named after the tables.

One file per job, named after it.  Files starting with ``_`` are shared CTEs,
spliced in where a job's file writes ``@name@``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"@(\w+)@")


def _expand(text: str) -> str:
    return _INCLUDE.sub(lambda m: _expand((HERE / f"_{m.group(1)}.sql").read_text().strip()), text)


def load(name: str) -> str:
    return _expand((HERE / f"{name}.sql").read_text())


def load_all() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
