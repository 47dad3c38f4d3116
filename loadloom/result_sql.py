"""DuckDB reference queries that define each job's expected result from the input tables.

The queries are in the ``sql`` directories next to the jobs. They are an independent implementation that
the jobs are tested against; no job runs them. A ``{{name}}`` placeholder expands to another query.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_RESULT_SQL_PATHS = {path.stem: path for path in sorted(_ROOT.glob("*/sql/*.sql"))}
_SHARED_SQL_PATHS = {path.stem: path for path in _ROOT.glob("*/sql/shared/*.sql")}

SQL_JOBS = tuple(_RESULT_SQL_PATHS)


def load_sql(name: str) -> str:
    """Load the SQL for a job result or shared subquery, expanding placeholders recursively."""
    template = (_RESULT_SQL_PATHS | _SHARED_SQL_PATHS)[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
