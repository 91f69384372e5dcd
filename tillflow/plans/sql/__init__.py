"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` file computes one query's result over the source tables,
registered as views under their table names.  A file may read the result of
another reference query by its name; ``reference_sql`` resolves those into
common table expressions.  The files serve as independent tests of the
Spark plans.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))


def _text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def _deps(text: str) -> list[str]:
    m = re.search(r"^--\s*uses:\s*(.+)$", text, re.MULTILINE)
    return [d.strip() for d in m.group(1).split(",")] if m else []


def reference_sql(name: str) -> str:
    """Standalone SQL for ``name``, with the results it reads inlined as CTEs.

    ``sales_fact over corrected_headers`` among the used results stands for the sales fact of other headers: it and all it
    builds on read ``corrected_headers`` for ``pos_transaction``, and its CTE is ``sales_fact_over_corrected_headers``.
    """
    ctes: dict[str, str] = {}

    def visit(n: str, headers: str) -> str:
        n, _, own = n.partition(" over ")
        headers = own or headers
        text = _text(n)
        renamed = {d: visit(d, headers) for d in _deps(text)}
        if headers:
            visit(headers, "")
            renamed["pos_transaction"] = headers
        for old, new in renamed.items():
            text = re.sub(rf"\b{old}\b(?! over)", new, text)
        cte = f"{n}_over_{headers}" if headers else n
        ctes.setdefault(cte, text)
        return cte

    main = visit(name, "")
    text = ctes.pop(main)
    if not ctes:
        return text
    return "WITH " + ",\n".join(f"{d} AS (SELECT * FROM (\n{t}\n))" for d, t in ctes.items()) + f"\nSELECT * FROM (\n{text}\n)"
