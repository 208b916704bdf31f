"""Every job with an expected-result query returns the same bag of rows as DuckDB.

Checked on the sf0.01 tables and on the odd tables, which add NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from postlens import jobs
from tests.compare import SQL_DIR, bag_diff, duck, duck_rows, spark_rows, sql_for

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    df = getattr(jobs, name)(spark, data_dir)
    expected_cols = [d[0] for d in duck(data_dir).execute(sql_for(name)).description]
    assert df.columns == expected_cols
    got = spark_rows(df)
    want = duck_rows(duck(data_dir), sql_for(name))
    diff = bag_diff(got, want)
    assert not diff, diff
