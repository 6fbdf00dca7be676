"""Every job that has reference SQL beside it returns the same rows as DuckDB over the same tables.

Jobs and their SQL are paired by name: ``job`` in a plans module and
``JOB_SQL`` in the same module. They run on the small table copy with nulls,
repeated rows and repeated keys, and on the smallest scale.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import eventfold.plans
from oracle import assert_same_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(eventfold.plans.__path__):
        mod = importlib.import_module(f"eventfold.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) > 80


@pytest.mark.parametrize("job,sql", PAIRS)
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_smallest_scale(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(job(spark, folder), sql, folder)
