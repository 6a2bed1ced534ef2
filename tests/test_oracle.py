"""Every query with DuckDB SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from acqflow.plans import acquisition, analytics, attribution, growth, migration, quality, registry_jobs, reports, rollups, usage
from tests.oracle import diff, duck, spark_rows, sql_rows

MODULES = (acquisition, rollups, growth, migration, analytics, registry_jobs, reports, quality, attribution, usage)


def _cases():
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr != "PARSED_LOG_CTE":
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(mod, attr[:-4].lower(), id=f"{mod.__name__.split('.')[-1]}.{attr[:-4].lower()}")


@pytest.mark.parametrize("mod,name", list(_cases()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, mod, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{scale} tables not present")
    got = spark_rows(getattr(mod, name)(spark, data_dir))
    want = sql_rows(duck(data_dir), getattr(mod, name.upper() + "_SQL"))
    assert got == want, diff(got, want)
