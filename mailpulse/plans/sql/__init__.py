"""DuckDB statements that state what some reports return, used to test them.

Each ``<report>.sql`` file computes the report of the same name over the
tables registered as views under their table names. A file may refer to
another report's statement as ``{{other_report}}``; ``reference_sql``
expands it as a subquery.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    """Names of the reports that have a statement (helpers start with "_")."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The statement for report ``name`` with every ``{{other}}`` expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)", text)
