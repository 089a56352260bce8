"""DuckDB statements that say plainly what the queries return, for tests to compare them with.

Each is a file in the `sql` folder beside its query's code. A line `-- uses: a, b` makes the results
of the files `a.sql` and `b.sql` available to it under those names.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def exists(name: str) -> bool:
    """Whether there is a statement of that name."""
    return name in _find_sql_files()


def load_sql_steps(name: str) -> dict[str, str]:
    """The text of everything that a statement uses, by name and in order, and its own text last."""
    return {part: _read_sql(part) for part in _resolve_dependencies(name)}


def build_statement(name: str) -> str:
    """A complete statement over the input tables, with everything that it uses in front."""
    *used, (_, own) = load_sql_steps(name).items()
    parts = ",\n".join(f"{part} AS (\n{text})" for part, text in used)
    return f"WITH {parts}\nSELECT * FROM (\n{own})" if used else own


def _resolve_dependencies(name: str) -> list[str]:
    direct = [
        part
        for line in _USES_PATTERN.findall(_read_sql(name))
        for part in line.split(", ")
    ]
    nested = [inner for part in direct for inner in _resolve_dependencies(part)]
    return list(dict.fromkeys([*nested, name]))


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
