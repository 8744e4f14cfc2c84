"""Every report against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quotaline.operators import (activity_sql, bookings_sql, commission_sql, deal_changes_sql,
                                 history_sql, quality_sql, reconcile_sql)
from quotaline.plans import jobs

from compare import assert_same, duck

ORACLES = {}
for module in (activity_sql, bookings_sql, commission_sql, deal_changes_sql, history_sql,
               quality_sql, reconcile_sql):
    ORACLES.update(module.ORACLES)


@pytest.fixture(scope="module")
def con(sf_root):
    return duck(sf_root)


@pytest.fixture(scope="module")
def odd_con(data_dir):
    return duck(f"{data_dir}/odd")


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf_root, con, name):
    df = getattr(jobs, f"{name}_job")(spark, sf_root)
    assert_same(df, con, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql_on_odd_rows(spark, data_dir, odd_con, name):
    """The small tables with nulls, repeated lines and repeated keys."""
    df = getattr(jobs, f"{name}_job")(spark, f"{data_dir}/odd")
    assert_same(df, odd_con, ORACLES[name])


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_exception_log_keys(spark, data_dir, sub):
    """Every offending line and rule once; the JSON record is left out."""
    root = f"{data_dir}/{sub}"
    df = jobs.exception_log_job(spark, root).select("source", "rule", "action", "record_key")
    assert_same(df, duck(root), quality_sql.EXCEPTION_LOG_KEYS)
