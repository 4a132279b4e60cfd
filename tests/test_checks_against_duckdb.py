"""Each query with a DuckDB restatement returns the same rows as that statement."""

import decimal

import duckdb
import pytest

from parcelmart.plans import duckdb_sql, jobs

TABLES = ("scan_events", "landing_lines", "hub_master", "warehouse_hubs", "warehouse_partners")
NAMES = [n for n in duckdb_sql.names() if hasattr(jobs, n)]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_same_rows(spark, duck, small_dir, name):
    res = duck.execute(duckdb_sql.statement(name))
    expected_cols = [d[0] for d in res.description]
    expected = _bag(res.fetchall())
    df = getattr(jobs, name)(spark, small_dir)
    assert df.columns == expected_cols
    assert _bag(df.collect()) == expected
