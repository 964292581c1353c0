"""Reference SQL definitions of the query results.

Each package has one file per result in its `sql` directory, written for DuckDB against views named after the
source files. They favor simplicity over performance and serve as an independent check on the Spark jobs.
A `${name}` placeholder is replaced with the SQL from the file of that name.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def sql_definition(name: str) -> str:
    """Return the reference SQL for `name` with placeholders expanded recursively."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"There is no SQL definition of {name}.")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: sql_definition(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
