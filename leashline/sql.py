"""Reference SQL (DuckDB dialect) used to validate the results of the Spark queries.

Each statement is a file in the `sql` directory next to its query. A `{{name}}` placeholder includes
the file with that name, so shared definitions are written only once.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the SQL statement `name`, recursively expanding its includes."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), template)
