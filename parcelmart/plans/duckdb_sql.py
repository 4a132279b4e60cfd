"""The same queries restated in DuckDB SQL over the input tables.

They serve as independent checks: each statement rebuilds what it needs from
``scan_events``, ``warehouse_hubs``, ``warehouse_partners`` and ``hub_master``
(registered as views under those names) with a shared prelude of CTEs.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("parcelmart.plans").joinpath("duckdb")


# Statements whose double-valued aggregates (means, interpolated medians, ratios of
# decimals) can differ from Spark's in the last bits; they are compared with a
# tolerance rather than bit for bit.
APPROXIMATE_DOUBLES = frozenset({"transit_time_by_partner", "hub_transfer_flows", "hub_dwell_time", "weight_outliers"})


def names(exact_only: bool = False) -> list[str]:
    found = sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql") and p.name != "prelude.sql")
    return [n for n in found if not (exact_only and n in APPROXIMATE_DOUBLES)]


def statement(name: str) -> str:
    """Full DuckDB statement for ``name``: the prelude followed by its final SELECT."""
    prelude = _FOLDER.joinpath("prelude.sql").read_text()
    body = _FOLDER.joinpath(f"{name}.sql").read_text()
    return prelude.rstrip() + "\n" + body
