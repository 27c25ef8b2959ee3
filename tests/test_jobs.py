"""Run every job on edge-case data, comparing with its Python or SQL reference if it has one."""

from configparser import ConfigParser
from importlib import resources

import duckdb
import pytest
from pyspark.sql.types import StructType

from dealtape.plans.catalog import jobs, reference_sql
from dealtape.schemas import TABLE_SCHEMAS
from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.threads import side_by_side

JOBS = jobs()
JOBS_WITH_PYTHON_REFERENCE = [name for name in JOBS if hasattr(expected, name)]
JOBS_WITH_SQL_REFERENCE = [
    name
    for name in JOBS
    if (resources.files("dealtape.plans") / f"{name}.sql").is_file()
]

EXPECTED_SCHEMAS = ConfigParser()
EXPECTED_SCHEMAS.read_string(
    (resources.files("tests.support") / "result_columns.ini").read_text()
)


def run_job_and_check_schema(spark, name, input_dir):
    """Run a job, assert that its column names and types are as expected, and return the result."""
    result_df = JOBS[name](spark, input_dir)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS["jobs"][name]).simpleString()
    )
    return result_df


def run_reference_sql(name, input_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(reference_sql(name)).fetchall()


@pytest.mark.parametrize("name", JOBS_WITH_PYTHON_REFERENCE)
@side_by_side
def test_job_matches_python_reference(request, spark, odd, name):
    expected_rows = list(getattr(expected, name)(odd))
    assert expected_rows, "the made-up tables should give this job something to find"
    assert_same_rows(run_job_and_check_schema(spark, name, odd.folder), expected_rows)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_REFERENCE)
def test_job_matches_sql_reference(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables).folder
    expected_rows = run_reference_sql(name, input_dir)
    assert expected_rows
    assert_same_rows(run_job_and_check_schema(spark, name, input_dir), expected_rows)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if name not in JOBS_WITH_PYTHON_REFERENCE + JOBS_WITH_SQL_REFERENCE
    ],
)
@side_by_side
def test_job_without_reference_runs_on_edge_cases(request, spark, odd, name):
    run_job_and_check_schema(spark, name, odd.folder).collect()
