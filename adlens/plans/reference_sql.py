"""Reference SQL of the jobs, for DuckDB over the raw tables as views.

Each step of the master is a small ``.sql`` file beside the operator that
computes it (``adlens/operators/sql``), each report and analysis one beside
the plans (``adlens/plans/sql``), and each raw read one beside the readers
(``adlens/sources/sql``).  ``reference_sql(name)`` chains the steps
as common table expressions, names the master ``master``, and ends with the
requested query.  The test suite compares every job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_OPERATOR_SQL = Path(__file__).resolve().parent.parent / "operators" / "sql"
_PLAN_SQL = Path(__file__).resolve().parent / "sql"
_SOURCE_SQL = Path(__file__).resolve().parent.parent / "sources" / "sql"

# The master's steps in dependency order; each may use the ones before it.
MASTER_STEPS = (
    "clean_campaigns",
    "clean_ads",
    "clean_conversions",
    "rollup_ads",
    "rollup_conversions",
    "aggregate_daily",
    "attach_totals",
    "compute_kpis",
    "kpi_thresholds",
    "flag_underperformers",
    "campaign_calendar",
)

STANDALONE_STEPS = ("ad_row_rejects", "duplicate_campaigns", "budget_pacing", "arrival_lag")


def _read(path: Path) -> str:
    return "\n".join(line for line in path.read_text().splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    names = list(MASTER_STEPS) + list(STANDALONE_STEPS)
    names += sorted(p.stem for p in _PLAN_SQL.glob("*.sql"))
    names += sorted(p.stem for p in _SOURCE_SQL.glob("*.sql"))
    return names


def reference_sql(name: str) -> str:
    """The full DuckDB query of ``name`` over the raw tables."""
    ctes = [f"{step} AS (\n{_read(_OPERATOR_SQL / (step + '.sql'))}\n)" for step in MASTER_STEPS]
    ctes.append("master AS (SELECT * FROM flag_underperformers)")
    if name in MASTER_STEPS:
        final = f"SELECT * FROM {name}"
    elif (_OPERATOR_SQL / f"{name}.sql").exists():
        final = _read(_OPERATOR_SQL / f"{name}.sql")
    elif (_SOURCE_SQL / f"{name}.sql").exists():
        return _read(_SOURCE_SQL / f"{name}.sql")
    else:
        final = _read(_PLAN_SQL / f"{name}.sql")
    return "WITH " + ",\n".join(ctes) + "\n" + final
