"""Job plans: ingest, audit and the reports built on them.

Next to the job modules (here, in ``sources`` and in ``streaming``) lie
``<query>.sql`` files: the same result stated as plain SQL over the stored
tables (DuckDB dialect), used by the tests as an independent statement of
what each query returns. A file whose first line is
``-- after: <base>`` continues the ``WITH`` clause of ``<base>.sql``.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_LIBRARY = os.path.dirname(_HERE)
_SQL_DIRS = [os.path.join(_LIBRARY, d) for d in ("plans", "sources", "streaming")]


def _sql_path(name: str) -> str:
    for d in _SQL_DIRS:
        path = os.path.join(d, f"{name}.sql")
        if os.path.exists(path):
            return path
    raise KeyError(name)


def sql_statement(name: str) -> str:
    """The SQL statement of query ``name``, with any shared steps it builds on."""
    with open(_sql_path(name), encoding="utf-8") as fh:
        text = fh.read()
    first, _, rest = text.partition("\n")
    if first.startswith("-- after:"):
        return sql_statement(first.split(":", 1)[1].strip()) + rest
    return text


def sql_statement_names() -> list[str]:
    """Names of all queries that have a SQL statement (shared bases excluded)."""
    names = []
    for d in _SQL_DIRS:
        if not os.path.isdir(d):
            continue
        for f in sorted(os.listdir(d)):
            if f.endswith(".sql") and not f.endswith("_base.sql"):
                names.append(f[: -len(".sql")])
    return sorted(names)
