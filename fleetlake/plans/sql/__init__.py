"""DuckDB SQL reference implementations of each job, querying views named after the input tables.

The statements favour readability over scalability and share no code with the jobs, so comparing results tests both.
In a statement, `$name` expands to the fragment `shared/name.sql`. Timestamps are timezone-naive UTC.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def expand_fragments(sql: str) -> str:
    """Recursively replace `$name` placeholders with their shared SQL fragments."""
    template = Template(sql.strip())
    fragments = {
        name: (_SQL_DIR / "shared" / f"{name}.sql").read_text()
        for name in template.get_identifiers()
    }
    return template.substitute(
        {name: expand_fragments(fragment) for name, fragment in fragments.items()}
    )


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement with all shared fragments expanded."""
    return expand_fragments((_SQL_DIR / f"{job_name}.sql").read_text())
