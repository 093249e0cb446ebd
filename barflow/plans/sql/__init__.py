"""DuckDB statements of what the jobs return, used as test oracles.

Each ``<name>.sql`` file states one job's result over the raw tables,
registered as views under their table names.  ``{{other}}`` includes the
statement ``other.sql`` as a subquery, so shared steps such as the clean bar
table are stated once.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Names of all statements."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def statement(name: str) -> str:
    """The statement ``name`` with its includes expanded."""
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        text = fh.read().strip().rstrip(";")
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)) + ")", text)
