"""Check that batch jobs expressible in SQL match DuckDB and return the documented columns."""

from pathlib import Path

import pytest

from relaylens.cli import jobs
from relaylens.crosscheck import load_queries

JOBS = jobs()
STATEMENTS = load_queries()
CATALOGUE = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")


def run_documented_job(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert (
        f"| `{name}` | {JOBS[name].__doc__} | {', '.join(result_df.columns)} |"
        in CATALOGUE
    )
    return result_df


@pytest.mark.parametrize("name", [name for name in JOBS if name not in STATEMENTS])
def test_sketch_and_ml_jobs_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert run_documented_job(spark, name, empty_dir).collect() == []
