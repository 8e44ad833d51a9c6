"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file is a query over the raw tables ``user_purchase``,
``movie_review`` and ``log_reviews``. Files may name the shared staging
views defined in ``_staged.sql``; :func:`reference_queries` prepends them as
CTEs so every query stands alone.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_queries() -> dict[str, str]:
    """Job name -> self-contained DuckDB SQL."""
    staged = _read("_staged.sql").strip()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir()):
        name = entry.name
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        body = entry.read_text(encoding="utf-8").strip().rstrip(";")
        out[name[:-4]] = f"WITH {staged}\n{body}"
    return out
