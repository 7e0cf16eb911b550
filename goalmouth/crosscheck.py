"""Independent DuckDB SQL implementations of each exact query over the feed's tables.

Each statement is named after its query and stored in the ``sql`` folder next to the query's code.
The tests compare the two results. Estimates and models have no single correct result, so
``sql/exact`` provides the ground truth they are evaluated against. All statements may use the
shared CTEs in ``star/sql/common_tables.sql``.
"""

from pathlib import Path

from goalmouth.catalog import PACKAGES

_PACKAGE_DIR = Path(__file__).parent


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    ctes = (_PACKAGE_DIR / "star" / "sql" / "common_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def load_statements(folder: Path) -> dict[str, str]:
    """Load each ``.sql`` file in a folder as a self-contained statement, keyed by name."""
    paths = sorted(folder.glob("*.sql"))
    return {path.stem: prepend_ctes(path.read_text(encoding="utf-8")) for path in paths}


def load_crosscheck_statements(folder: str = "sql") -> dict[str, str]:
    """Load the statements from the given subfolder of every package, keyed by name."""
    return {
        name: statement
        for package in PACKAGES
        for name, statement in load_statements(_PACKAGE_DIR / package / folder).items()
    }
