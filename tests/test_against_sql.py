"""Every query with a DuckDB statement returns the same rows as that
statement (as a multiset, with the same column names), on the regular tables
and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from shelfstar import jobs
from shelfstar.reference_sql import all_reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

SQL = all_reference_sql()
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def cons():
    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, cons, name, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, base)
    con = cons[folder]
    expected_cols = [d[0] for d in con.execute(SQL[name]).description]
    assert df.columns == expected_cols
    got, want = rows_of_spark(df), rows_of_duck(con, SQL[name])
    assert sorted(got, key=repr) == sorted(want, key=repr), diff(got, want)
