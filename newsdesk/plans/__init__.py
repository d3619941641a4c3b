"""The jobs and reports, composed from operators and column functions.

Some jobs have a statement in plain SQL beside their code
(``<job>.sql``).  It states the result independently of the Spark plan, over
the stored tables registered as views under their own names, and the test
suite checks each job against it.  ``$name`` marks a parameter.
"""

from __future__ import annotations

import os
import string

_HERE = os.path.dirname(__file__)


def sql_statement(name: str, **params) -> str:
    """Text of ``<name>.sql`` with its ``$parameters`` filled in."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))
    return string.Template(text).substitute({k: str(v) for k, v in params.items()})


def company_sql(name: str, as_of: str | None = None) -> str:
    """SQL statement of a company job, with the master list (and the
    snapshots it builds on) inlined."""
    import datetime as dt

    master = sql_statement("company_master")
    if as_of is None:
        return sql_statement(name, company_master=master)
    day = dt.date.fromisoformat(as_of)
    prev_day = day.replace(day=1) - dt.timedelta(days=1)

    def snapshot(d):
        return sql_statement("market_cap_snapshot", company_master=master, as_of=d.isoformat(),
                             month=f"{d.year:04d}-{d.month:02d}")

    return sql_statement(name, company_master=master, as_of=day.isoformat(),
                         month=f"{day.year:04d}-{day.month:02d}", prev_day=prev_day.isoformat(),
                         prev_month=f"{prev_day.year:04d}-{prev_day.month:02d}",
                         snapshot=snapshot(day), prev_snapshot=snapshot(prev_day))
