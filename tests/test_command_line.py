"""End-to-end CLI tests that run jobs from a plant config file, as a scheduler or operator would."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace import commands
from millrace.catalog import discover_queries
from millrace.cli import main
from millrace.config import load_settings
from millrace.plant import Plant
from millrace.schemas import FAULTS, MACHINES, SPECS
from tests import awkward
from tests.support import Producer, make_arrow_table, at, make_message_json

PROJECT_ROOT = Path(__file__).parents[1]
SENSORS = {"bearing_temp": 58.0, "vibration_rms": 2.5}


class PlantFixture:
    """Test plant in a temporary directory, with one machine whose latest readings exceed limits."""

    def __init__(self, spark, base_dir: Path, extra_settings: str = ""):
        self.warehouse = base_dir / "tables"
        self.config = base_dir / "plant.toml"
        self.producer = Producer(base_dir / "topic")
        self.config.write_text(
            f'checkpoints = "{base_dir}/checkpoints"\nwarehouse = "{self.warehouse}"\n'
            f'topic.path = "{self.producer.path}"\n{extra_settings}'
        )
        self.plant = Plant(spark, load_settings(self.config))
        for second, factor in ((0, 1), (70, 2)):
            values = {sensor: factor * baseline for sensor, baseline in SENSORS.items()}
            self.producer.send(
                second, *(make_message_json(1, *v, at(second)) for v in values.items())
            )
        self._add_list("specs", SPECS, awkward.SENSOR_SPEC_ROWS)
        self._add_list("machines", MACHINES, [(1, "Lathe", "Hall B", list(SENSORS))])
        self._add_list("faults", FAULTS, [])

    def run(self, command: str, *options: str) -> None:
        main([command, "--config", str(self.config), *options])

    def count(self, name: str) -> int:
        return pq.read_table(self.warehouse / name).num_rows

    def _add_list(self, name, layout, rows) -> None:
        (self.warehouse / name).mkdir(parents=True)
        pq.write_table(
            make_arrow_table(layout, rows), self.warehouse / name / "list.parquet"
        )


@pytest.fixture
def site(spark, tmp_path):
    return PlantFixture(spark, tmp_path)


def test_streaming_jobs_populate_output_tables(site):
    for job in ("live-dashboards", "live-alerts", "event-minutes", "watermark-trace"):
        site.run(job, "--once")
    expected = {
        "latest_readings": 2,
        "sessions": 1,
        "location_minutes": 4,
        "limit_alerts": 2,
        "silences": 1,
        "heat_alerts": 1,
        "event_minutes": 2,
        "traced_readings": 4,
    }
    assert {name: site.count(name) for name in expected} == expected


def test_maintenance_jobs_use_configured_tables(site):
    # The decimal comma is a synthetic defect injected for this test.
    site.producer.send(
        71, make_message_json(1, "bearing_temp", 1.5, at(9)).replace("1.5", '"1,5"')
    )
    site.producer.send(72, make_message_json(1, "bearing_temp", 60.0, at(1)))
    next_day_args = ["--now", "2025-06-10T03:00:00+02:00"]
    model_args = ["--model", str(site.warehouse / "model")]
    steps = [
        (["topic-to-lake", *next_day_args], "lake", 5),
        (["redrive-quarantine"], "raw", 6),
        (["compact-tables"], "raw", 6),
        (["merge-lake"], "lake", 6),
        (["repair-lake"], "lake", 6),
        (["repair-late-windows"], "aggregates", 6),
        (["backfill-windows", *next_day_args], "aggregates", 24),
        (["learn-baselines", *next_day_args], "baselines", 0),
        (["train-risk-model", *next_day_args, *model_args], "raw", 6),
        (["score-risk", *next_day_args, *model_args], "risks", 1),
        (["publish-history", *next_day_args], "../topic", 12),
        (["compress-history", *next_day_args], "compressed_history", 5),
        (["archive-expired", *next_day_args, "--days", "1"], "hourly_archive", 2),
        (["export-changed-dates"], "lake", 0),
        (["nightly-upkeep", *next_day_args, "--days", "1"], "hourly_archive", 2),
    ]
    for command, table, expected_count in steps:
        site.run(*command)
        assert site.count(table) == expected_count, command


def test_live_sql_logs_every_row(site, tmp_path):
    statement = "SELECT device_id, explode(sequence(1, 10)) AS copy FROM live_readings"
    site.run("live-sql", "--once", "--statement", statement)
    files = tmp_path.glob("checkpoints/live-sql/log/*/*.json")
    assert sum(len(file.read_text().splitlines()) for file in files) == 40


def test_retired_directories_are_listed_after_grace_period(site, capsys):
    site.run("raw-ingest", "--once")
    site.run("apply-retention", "--now", "2026-01-01")
    site.run("list-purgeable")
    assert capsys.readouterr().out == ""
    site.run("list-purgeable", "--now", "9000-01-01")
    [listed_uri] = capsys.readouterr().out.splitlines()
    [retired_dir] = site.warehouse.glob("raw/_retired/*")
    assert listed_uri == f"file:{retired_dir}"


def test_file_replay_is_idempotent(site, tmp_path):
    recording_dir = tmp_path / "recording"
    recording_dir.mkdir()
    (recording_dir / "shift.jsonl").write_text(awkward.VALID_MESSAGE)
    path_args = [
        "--recording",
        str(recording_dir),
        "--output",
        str(site.warehouse / "replayed"),
    ]
    site.run("replay-files", *path_args)
    site.run("replay-files", *path_args)
    assert site.count("replayed") == 1


def test_catalog_query_runs_on_snapshot(site, tmp_path):
    snapshot_dir = str(tmp_path / "snapshot")
    output_dir = str(tmp_path / "result")
    site.run("raw-ingest", "--once")
    site.run("export-lake")
    site.run("take-snapshot", "--output", snapshot_dir)
    time_range_args = ["--start", "2025-06-09T00:01:00", "--end", "2025-06-10"]
    main(
        [
            "query",
            "lake_time_range_read",
            "--data",
            snapshot_dir,
            "--output",
            output_dir,
            *time_range_args,
        ]
    )
    assert sorted(pq.read_table(output_dir)["sensor_val"].to_pylist()) == [5.0, 116.0]


def test_catalog_query_reads_configured_tables_as_of_date(site, tmp_path):
    output_dir = str(tmp_path / "result")
    site.run("raw-ingest", "--once")
    options = [
        "--config",
        str(site.config),
        "--as-of",
        "2025-06-16",
        "--output",
        output_dir,
    ]
    main(["query", "missing_hourly_readings", *options])
    missing_hours = pq.read_table(output_dir)["hour_start"].to_pylist()
    assert sorted(missing_hours) == [
        at(3600 * hour) for hour in range(1, 168) for _ in SENSORS
    ]


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ("", "needs the setting 'warehouse'"),
        ("tables.lakes.path = 'elsewhere'", "no table named lakes"),
        ("warehouse =", "cannot read"),
    ],
)
def test_invalid_config_exits_with_usage_error(
    spark, tmp_path, capsys, settings, complaint
):
    (tmp_path / "plant.toml").write_text(settings)
    with pytest.raises(SystemExit):
        main(["nightly-flow", "--config", str(tmp_path / "plant.toml")])
    assert complaint in capsys.readouterr().err


def test_readme_lists_every_job_and_query():
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    jobs = [
        job.__name__.replace("_", "-")
        for job in commands.STREAM_JOBS + commands.BATCH_JOBS
    ]
    assert [
        name for name in [*jobs, *discover_queries()] if f"`{name}`" not in readme
    ] == []
