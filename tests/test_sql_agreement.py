"""Every job that has a SQL statement of its result agrees with it in DuckDB.

The pairing is by name: ``FOO_SQL`` in a plans module states the result of
that module's ``foo(spark, root)`` job with its default parameters.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import ledgerlake.plans
from tests.conftest import assert_same_rows, duck_rows, spark_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(ledgerlake.plans.__path__):
        module = importlib.import_module(f"ledgerlake.plans.{info.name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if job is not None:
                    out.append(pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    import os

    root = os.path.join(data_root, scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))
