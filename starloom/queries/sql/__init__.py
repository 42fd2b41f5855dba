"""DuckDB SQL reference implementations for checking query results against a second engine.

Each ``<query>.sql`` reads views named after the input tables, and may use the common table
expressions (CTEs) in ``_terms.sql``. They are written for clarity, not for scale or speed.
"""

from importlib import resources


def over_terms(body: str) -> str:
    """Build a self-contained SQL statement from the shared CTEs and ``body``."""
    shared_ctes = resources.files(__name__).joinpath("_terms.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{body}\n)"


def statements() -> dict[str, str]:
    """Return the available reference SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): over_terms(file.read_text())
        for file in sorted(
            resources.files(__name__).iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }
