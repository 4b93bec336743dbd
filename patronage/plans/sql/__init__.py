"""Reference implementations of the jobs in plain DuckDB SQL, used as test oracles.

Each file contains one query. Its ``-- uses:`` lines list the other files that it reads as tables;
``final = rfm_segments(ledger: combined_ledger)`` defines ``final`` as ``rfm_segments`` with
``ledger`` replaced by ``combined_ledger``. Jobs that involve model fitting, statistical tests,
matching or estimation are checked against brute-force implementations instead.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_LINE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?: = (\w+)\((\w+): (\w+)\))?")


def names() -> list[str]:
    """Return the names of the jobs and intermediate tables that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.rglob("*.sql"))


def build_query(name: str, replacements: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    replacements = dict(replacements or {})
    ctes: dict[str, str] = {}

    def load_sql(table: str) -> str:
        (path,) = _SQL_DIR.rglob(f"{replacements.get(table, table)}.sql")
        sql = path.read_text(encoding="utf-8")
        for cte_name, query_name, old, new in _DEPENDENCY_PATTERN.findall(
            ", ".join(_USES_LINE_PATTERN.findall(sql))
        ):
            if cte_name not in ctes:
                ctes[cte_name] = (
                    build_query(query_name, replacements | {old: new})
                    if query_name
                    else load_sql(cte_name)
                )
        return sql

    ctes["result"] = load_sql(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM result"
