"""Reference SQL: each table or report stated once more in DuckDB, for testing.

Every module of :mod:`retailstar.plans` keeps its statements next to its
builders in ``REFERENCE_SQL``; a statement refers to the tables it needs by
name. :func:`reference_sql` inlines those as common table expressions, so the
result runs against nothing but the staging tables.
"""

from __future__ import annotations

import re


def registry() -> dict[str, str]:
    from retailstar.plans import analytics, baskets, chunks, history, ods, quality, reports, star
    out: dict[str, str] = {}
    for module in (ods, star, reports, analytics, baskets, history, chunks, quality):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out


def _deps(sql: str, names) -> list[str]:
    return [n for n in names if re.search(rf"\b{re.escape(n)}\b", sql)]


def reference_sql(name: str, known: dict[str, str] | None = None) -> str:
    """The statement for ``name`` with every table it depends on inlined."""
    known = known or registry()
    order: list[str] = []

    def visit(n: str, stack: tuple = ()) -> None:
        if n in order or n in stack:
            return
        for d in _deps(known[n], [k for k in known if k != n]):
            visit(d, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS ({known[n].strip()})" for n in order if n != name]
    body = known[name].strip()
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({body})"
