"""DuckDB SQL that states what some queries return, over the input tables
registered as views under their names.  Tests compare each query with it."""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Query name to SQL text, one ``<name>.sql`` file per query."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
