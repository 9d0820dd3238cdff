"""Composing the reference SQL that states what each query returns.

The SQL is written for DuckDB over the raw tables registered as views under
their own names. A query's SQL reads the upstream results it needs
(``order_fact``, ``customer_churn_table``, ...) by name; ``with_views`` makes
it self-contained by defining those names as common table expressions.
"""

from __future__ import annotations


def with_views(body: str, **views: str) -> str:
    """``WITH name AS (sql), ... body`` for the given upstream views, in order."""
    if not views:
        return body.strip()
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in views.items())
    body = body.strip()
    if body[:5].upper() == "WITH ":
        # The body has its own common table expressions: continue the list.
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
