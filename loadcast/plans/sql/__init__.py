"""Reference SQL for queries whose result can be stated declaratively.

Each ``<query>.sql`` file states, in DuckDB's dialect over the raw tables
registered as views under their own names, what the query of the same name
returns.  The tests run both and compare the results row for row.

A file may use another file's statement as a subquery by writing its name in
double braces (``{{flatten_points}}``); files whose names start with an
underscore hold shared steps and are not queries themselves.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The reference SQL of one query, with included statements expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + _strip_comments(load(m.group(1))) + ")", text)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
