"""Map entry points to their equivalent DuckDB SQL, where it is defined."""

from __future__ import annotations

from importlib import import_module

from feedlens.plans.catalog import ENTRY_POINTS

# Each statement is defined in the sibling `<module>_sql` module under the entry point's uppercased name.
EQUIVALENT_SQL: dict[str, str] = {
    name: statement
    for name, function in ENTRY_POINTS.items()
    if (
        statement := getattr(
            import_module(f"{function.__module__}_sql"), name.upper(), None
        )
    )
}
