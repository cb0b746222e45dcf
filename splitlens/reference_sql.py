"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each job's SQL lives in a ``.sql`` file beside the code that computes it and
reads the raw tables as views named after them. Two conventions keep the files
short: the analysis windows and ``as_of`` are shared prefixes
(``sources/windows.sql``), and ``R2(x, y)`` / ``R4(x, y)`` stand for the exact
half-up rounding of ``x / y`` (integers) to 2 or 4 places, expanded here;
``Q2(x, y)`` is the same rounding as an integer count of hundredths.
Day-N retention files take ``{n}`` from the job name.
"""

from __future__ import annotations

import re
from pathlib import Path

ROOT = Path(__file__).parent

# Where each job's SQL file lives, relative to the package.
SQL_FILES = {
    "experiment_catalog": "sources/experiment_catalog.sql",
    "running_experiments": "sources/running_experiments.sql",
    "experiment_phases": "sources/experiment_phases.sql",
    "phase_window": "sources/phase_window.sql",
    "source_scan": "sources/source_scan.sql",
    "experiment_size_plan": "plans/experiment_size_plan.sql",
}

_ARGS = r"\(\s*([A-Za-z_][A-Za-z0-9_.]*)\s*,\s*([A-Za-z_][A-Za-z0-9_.]*)\s*\)"
_ROUND = re.compile(r"\bR([0-9])" + _ARGS)
_UNITS = re.compile(r"\bQ([0-9])" + _ARGS)


def _units(p: int, x: str, y: str) -> str:
    return (f"(CASE WHEN ({y}) = 0 OR ({x}) IS NULL OR ({y}) IS NULL THEN NULL ELSE "
            f"(CASE WHEN (({x}) < 0) <> (({y}) < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs(CAST({x} AS HUGEINT)) * {10 ** p} + abs(CAST({y} AS HUGEINT))) "
            f"// (2 * abs(CAST({y} AS HUGEINT)))) END)")


def _expand_round(sql: str) -> str:
    sql = _UNITS.sub(lambda m: _units(int(m.group(1)), m.group(2), m.group(3)), sql)
    return _ROUND.sub(lambda m: (f"(CAST({_units(int(m.group(1)), m.group(2), m.group(3))} "
                                 f"AS DOUBLE) / {float(10 ** int(m.group(1)))})"), sql)


def _read(rel: str) -> str:
    return (ROOT / rel).read_text()


def reference_sql(name: str) -> str | None:
    """The job's SQL with shared prefixes and rounding expanded, or None."""
    n = None
    m = re.fullmatch(r"(all|new)_retention_d([0-9]+)", name)
    if m:
        name, n = f"{m.group(1)}_retention", m.group(2)
    rel = SQL_FILES.get(name) or _metric_file(name)
    if rel is None or not (ROOT / rel).exists():
        return None
    body = _read(rel)
    if n is not None:
        body = body.replace("{n}", n)
    prefix = _read("sources/windows.sql") if "{windows}" in body else ""
    body = body.replace("{windows}", prefix)
    return _expand_round(body)


def _metric_file(name: str) -> str | None:
    for folder in ("operators", "operators/metrics"):
        if (ROOT / folder / f"{name}.sql").exists():
            return f"{folder}/{name}.sql"
    return None
