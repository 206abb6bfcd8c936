"""DuckDB reference queries that define the expected output of jobs, written for clarity rather than scale.

Each ``.sql`` file is stored next to the code it describes and may use the views in ``shared_views.sql``. With
the input tables registered by name, a statement produces an independent result to validate a job against.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/*.sql"))}


def list_statement_names() -> list[str]:
    """Return the names of all reference statements."""
    return list(_files())


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query that includes the shared views."""
    views = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}\nSELECT * FROM (\n{_files()[name].read_text(encoding='utf-8')})"
