"""Reference SQL definitions of the queries.

Each query with an exactly defined result has a DuckDB statement in the `sql` folder next to its code,
written for clarity rather than scalability. The tests compare the two implementations. In a statement,
`$name` expands to the shared common table expressions in `name.sql`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def read_statement(path: Path) -> str:
    """Read a SQL file and expand its shared CTE placeholders."""
    template = Template(path.read_text(encoding="utf-8").rstrip())
    return template.substitute(
        {name: get_statement(name) for name in template.get_identifiers()}
    )


def get_statement(name: str) -> str:
    """Return the SQL statement for a query. Its table names match the datasets in a data folder."""
    return read_statement(_SQL_FILES[name])
