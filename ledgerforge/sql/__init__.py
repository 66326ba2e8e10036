"""DuckDB statements of what some jobs return, used to test them.

Each ``<job>.sql`` file beside this module states one job's result over
the raw feeds registered as views under their feed names.
"""

from __future__ import annotations

from importlib import resources


def job_statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement shipped with the package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
