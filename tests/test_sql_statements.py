"""Every report with an SQL statement gives the same rows as DuckDB running that statement."""

import os

import pytest

from adpulse.jobs import experiment_job, reports, stored_reports
from adpulse.plans.statements import statement_names, statement_sql
from adpulse.sources.tables import read_table
from adpulse.streaming import streams
from tests.comparing import duckdb_rows, same_rows

MODULES = (experiment_job, reports, stored_reports, streams)


def report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


# Reports that read tables of the catalog instead of a folder.
CATALOG_REPORTS = {"sdk_incident_job": ("ad_views", "ad_actions", "app_partners")}


def catalog_report(spark, root, name):
    for table in CATALOG_REPORTS[name]:
        read_table(spark, root, table).createOrReplaceTempView(table)
    return report(name)(spark)


def test_every_sql_has_a_report():
    for name in statement_names():
        assert callable(report(name))


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", statement_names())
def test_matches_sql_statement(spark, data_dir, name, data_set):
    root = os.path.join(data_dir, data_set)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), data_set)
    if not os.path.isdir(root):
        pytest.skip(f"no {data_set} tables")
    df = catalog_report(spark, root, name) if name in CATALOG_REPORTS else report(name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(root, statement_sql(name))
    assert df.columns == cols
    ok, msg = same_rows(got, want)
    assert ok, msg
