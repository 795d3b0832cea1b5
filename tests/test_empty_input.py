"""Test that every job succeeds on empty input tables and returns a fully typed schema."""

import inspect

import pyarrow.parquet as pq
import pytest

from metriclode.cli import JOBS
from metriclode.operators.inference import ModelClient
from metriclode.schemas import TABLES

FIXED_ROW_COUNTS = {"extraction_funnel": 7, "domain_monthly_cost": 1}


@pytest.fixture(scope="module")
def empty(tiny, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = tiny.arrow(name)
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(
            table if name == "prompt_templates" else table[:0], table_dir / "0.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty, name):
    needs_model = "client" in inspect.signature(JOBS[name]).parameters
    result = JOBS[name](spark, empty, *[ModelClient(lambda: str)] * needs_model)
    assert "void" not in result.schema.simpleString()
    assert len(result.collect()) == FIXED_ROW_COUNTS.get(name, 0)
