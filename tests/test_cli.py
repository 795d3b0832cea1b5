import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from metriclode import cli
from metriclode.plans.steps_sql import VIEWER_COUNTS
from tests.awkward_data import job


def test_job_runs_with_settings_file(spark, tiny, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"as_of": "2024-06-30", "min_viewers": 1}))
    output_path = tmp_path / "result"
    cli.main(
        [
            "popular_reports",
            tiny.dir,
            "--settings",
            str(settings_path),
            "--save",
            str(output_path),
        ]
    )
    assert len(pq.read_table(output_path)) == len(tiny.sql(VIEWER_COUNTS))


def test_inference_job_requires_model_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["batch_infer", "somewhere"])
    assert "--model" in capsys.readouterr().err


def test_as_of_date_defaults_to_today(spark, tiny, tmp_path):
    def run_recent_jobs(name, *options):
        cli.main(["recent_jobs", data.dir, "--save", str(tmp_path / name), *options])
        return sorted(pq.read_table(tmp_path / name)["entry_id"].to_pylist())

    job_log = [job(1, "r"), job(2, "r", received_at=datetime.now(UTC))]
    data = tiny.copy_with(tmp_path, job_log=job_log)
    assert (
        run_recent_jobs("today"),
        run_recent_jobs("then", "--as-of", "2024-08-31"),
    ) == ([2], [1, 2])
