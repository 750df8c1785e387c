"""Reference SQL definitions of the jobs.

Each job with an exact result has a ``<job>.sql`` file next to it that computes the same result from
the source tables in DuckDB SQL, written for clarity rather than scale. The tests compare the two.
"""

from pathlib import Path

PACKAGE = Path(__file__).parent
SHARED_TABLES_SQL_PATH = PACKAGE / "model" / "dimensions_and_facts.sql"


def load_sql_definitions(directory: Path = PACKAGE) -> dict[str, str]:
    """Return a self-contained SQL statement for each job under ``directory``, keyed by job name."""
    shared_sql = SHARED_TABLES_SQL_PATH.read_text()
    return {
        path.stem: f"{shared_sql}SELECT * FROM (\n{path.read_text()})"
        for path in sorted(directory.rglob("*.sql"))
        if path != SHARED_TABLES_SQL_PATH
    }
