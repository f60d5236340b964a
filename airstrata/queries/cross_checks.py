"""DuckDB reference SQL for cross-checking the Spark queries of the same names.

The statements are simple implementations for single-machine data and share no code with
the Spark jobs. A first-line directive such as ``-- uses: a, c=b`` prepends
``sql/shared/a.sql`` and ``b.sql`` as CTEs named ``a`` and ``c``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = re.compile(r"-- uses: (.*)\n")


def names() -> list[str]:
    file_names = [file.name for file in _SQL_DIR.iterdir() if file.is_file()]
    return sorted(name.removesuffix(".sql") for name in file_names)


def statement(name: str) -> str:
    """Return a query's self-contained SQL, which reads views named after the input tables."""
    sql = (_SQL_DIR / f"{name}.sql").read_text()
    directive = _USES_DIRECTIVE.match(sql)
    if not directive:
        return sql
    ctes = ",\n".join(map(_load_shared_cte, directive.group(1).split(", ")))
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[directive.end():]})"


def _load_shared_cte(use: str) -> str:
    alias, _, file_stem = use.rpartition("=")
    return f"{alias or file_stem} AS (\n{(_SQL_DIR / 'shared' / f'{file_stem}.sql').read_text()})"
