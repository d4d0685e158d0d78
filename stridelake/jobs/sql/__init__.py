"""Reference SQL queries that define the jobs' expected results, in DuckDB's dialect.

They are written for clarity rather than scale, and the tests compare each job's output with its
query. Queries reference the snapshot's tables by name. A `{name}` placeholder expands to the query
of that name, or to one of the shared fragments in `parts/`.
"""

import re
from importlib.resources import files

SQL_DIR = files(__name__)
PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def has_statement(job_name: str) -> bool:
    return (SQL_DIR / f"{job_name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    directory = SQL_DIR if has_statement(name) else SQL_DIR / "parts"
    return expand_placeholders((directory / f"{name}.sql").read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each placeholder in the SQL with the corresponding subquery."""
    return PLACEHOLDER.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
