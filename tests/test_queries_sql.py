"""Each report query against its DuckDB statement on the small and the odd tables."""

import importlib
import math

import duckdb
import pytest

MODULES = ["history", "statistics", "derived", "encoders", "holdout", "selection", "reports", "profile", "intake", "month_ends"]
TABLES = ["loan_applications", "holdout_applications", "instalment_payments", "bureau_records", "intake_csv_records", "payment_corrections", "bureau_corrections"]


def pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"featurekit.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


def norm(v):
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def key(row):
    return tuple((x is None, str(x)) for x in row)


def run(spark, base_dir, module, query):
    mod = importlib.import_module(f"featurekit.plans.{module}")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    got = sorted((tuple(norm(x) for x in r) for r in getattr(mod, query)(spark, base_dir).collect()), key=key)
    exp = sorted((tuple(norm(x) for x in r) for r in con.execute(getattr(mod, query.upper() + "_SQL")).fetchall()), key=key)
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if not same(g, e)]
    assert not bad, bad[:2]


@pytest.mark.parametrize("module,query", pairs())
def test_small_tables(spark, small_dir, module, query):
    run(spark, small_dir, module, query)


@pytest.mark.parametrize("module,query", pairs())
def test_odd_tables(spark, odd_dir, module, query):
    run(spark, odd_dir, module, query)
