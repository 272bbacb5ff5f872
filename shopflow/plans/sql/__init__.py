"""Reference SQL (DuckDB dialect) stating what each named analysis returns.

Each ``<name>.sql`` file holds the statement's body; it reads the raw
tables as views named after them. The shared clean-log prefix
(``clean_log.sql``) is put in front, and ``@fragment`` pulls in another
shared common-table expression (``partner_bound``, ``landing_lines``,
``parsed_lines``). These statements are independent restatements used to
test the Spark jobs, not a second implementation that the jobs rely on.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"@(\w+)")


def _read(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def available() -> list[str]:
    """Names of analyses that have a reference statement."""
    fragments = {"clean_log", "partner_bound", "landing_lines", "parsed_lines"}
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name[:-4] not in fragments:
            names.append(entry.name[:-4])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for analysis ``name``."""
    body = _FRAGMENT.sub(lambda m: _read(m.group(1)), _read(name))
    return "WITH " + _read("clean_log") + "\n" + body


def over_clean_log(body: str) -> str:
    """A DuckDB statement running ``body`` after the shared clean-log prefix (``clean``, ``cal``)."""
    return "WITH " + _read("clean_log") + "\n" + body
