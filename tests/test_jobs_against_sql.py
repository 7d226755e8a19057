"""Every job with reference SQL returns exactly the rows that SQL states, on two sets of tables.

The SQL sits beside each job as a ``<NAME>_SQL`` constant, written in a different style
(correlated subqueries, EXISTS) from the job's joins and aggregates, so that the two are
independent statements of the same result.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from helpers import assert_same, duck

MODULES = ["checks", "views", "manifests", "sync_stages", "sync", "corrections", "progress", "truth", "review"]


def _jobs_with_sql():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tagcatalog.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "sql_")):
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                out.append(pytest.param(fn, sql, id=name))
    return out


JOBS = _jobs_with_sql()
_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = duck(folder)
    return _CONS[folder]


@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), _con(sf001), sql)


@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), _con(odd), sql)
