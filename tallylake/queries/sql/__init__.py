"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file references the raw tables by name and other files' results as `"@name"`.
`"+name"` refers to that file's result after the feed has been merged into the sales lines.
"""

from __future__ import annotations

import re
from importlib.resources import files

_QUERY_REF_PATTERN = re.compile(r'"@(\w+)"')
_AFTER_FEED_PATTERN = re.compile(r'"\+(\w+)"')


def load_sql(name: str) -> str:
    """Load a SQL file, including its dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (
                files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
            )
            for dependency in _QUERY_REF_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = _AFTER_FEED_PATTERN.sub(
                lambda match: _after_feed_sql(match[1]), sql
            )

    add_cte(name)
    definitions = ",\n".join(
        f'"@{cte_name}" AS (\n{sql})' for cte_name, sql in ctes.items()
    )
    return f'WITH {definitions}\nSELECT * FROM "@{name}"'


def _after_feed_sql(name: str) -> str:
    return f"""(
        WITH upserted AS ({load_sql("sales_upsert")})
        SELECT * FROM (
            WITH factsalestable AS (SELECT * EXCLUDE (messageid, change_type) FROM upserted)
            SELECT * FROM ({load_sql(name)})))"""
