"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

A file may use another file's result as a subquery by writing ``/*sql:NAME*/``
where the parenthesised subquery belongs; ``read_sql`` expands it, so the text
it returns runs on its own against the raw tables.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"/\*sql:([a-z0-9_]+)\*/")


def read_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder, with included files expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(\n" + read_sql(m.group(1)) + "\n)", text)
