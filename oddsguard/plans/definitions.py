"""Reference SQL for the queries, written in the DuckDB dialect against views named after the captures.

The SQL favours clarity over speed and shares no code with the Spark plans, which are tested against it.
A file may select from other files by declaring them as dependencies in its header: `-- uses: minute_bars`.
The form `-- uses: valid_events as events` substitutes one file for another in all subsequent references.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    subdirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_statement(name: str, ctes: dict[str, str]) -> str:
    """Return the named file's SQL statement and add its dependencies to `ctes` in topological order."""
    for directive in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in directive.split(", "):
            file_name, _, alias = dependency.partition(" as ")
            if (alias or file_name) not in ctes:
                ctes[alias or file_name] = _resolve_statement(file_name, ctes)
    return _USES_PATTERN.sub("", _load_sql_files()[name])


def has_plain_sql(name: str) -> bool:
    return name in _load_sql_files()


def build_standalone_sql(name: str) -> str:
    """Build a self-contained SELECT for the named query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    ctes["result"] = _resolve_statement(name, ctes)
    cte_sql = ",\n".join(
        f"{alias} AS (\n{statement})" for alias, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM result"
