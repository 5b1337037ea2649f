"""Load the DuckDB reference queries stored alongside jobs that produce exact results.

The queries assume default settings and are not designed to scale. Tests compare job output against
them. An `{other_job}` placeholder expands to that job's query as a subquery.
"""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def load_job_sql(job: Callable) -> str | None:
    """Return the job's query over views named after the source tables, or None if it has none."""
    return _expand_sql_template(job.__name__) if job.__name__ in _SQL_FILES else None


def _expand_sql_template(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"({_expand_sql_template(match[1])})", template
    )
