"""Reference DuckDB SQL that defines each job's expected result over the input tables.

The statements live in the ``sql`` folders next to the jobs. They are written for clarity, not for scale,
and the tests compare every job's output with its statement. A statement may select from another by its file name,
and may call the single-argument macros in ``functions/sql``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_STATEMENT_PATHS = {
    path.stem: path
    for subpackage in ("plans", "streaming")
    for path in (_PACKAGE / subpackage / "sql").rglob("*.sql")
}
_MACRO_PATHS = {
    path.stem: path for path in (_PACKAGE / "functions" / "sql").glob("*.sql")
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACRO_PATHS)})\(([^()]+)\)")


def has_result_sql(name: str) -> bool:
    return name in _STATEMENT_PATHS


def build_result_sql(name: str) -> str:
    """Build a single query for the statement ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str) -> None:
        sql = _STATEMENT_PATHS[statement_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _STATEMENT_PATHS and dependency not in ctes:
                add_cte(dependency)
        ctes[statement_name] = _MACRO_CALL_PATTERN.sub(_expand_macro, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{statement_name} AS MATERIALIZED (\n{sql})"
        for statement_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    expression = _MACRO_PATHS[call[1]].read_text(encoding="utf-8")
    return f"({expression.replace('$1', f'({call[2]})')})"
