"""Reference SQL definitions of the queries.

A ``.sql`` file next to each query's code defines its expected result in DuckDB SQL and is not
optimized for scale. The tests validate the Spark jobs against these statements. A ``$name``
placeholder expands to the statement in ``name.sql`` as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_definition_names() -> set[str]:
    """Return the names accepted by ``load_definition``."""
    return set(_SQL_FILES)


def load_definition(name: str) -> str:
    """Load the named SQL definition with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Replace each ``$name`` placeholder with the named definition as a subquery."""
    template = Template(statement)
    return template.substitute(
        {n: f"(\n{load_definition(n)})" for n in template.get_identifiers()}
    )
