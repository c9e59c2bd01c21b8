from functools import partial
from pathlib import Path

import pytest

from leashline import cli
from leashline.catalog import get_all_queries
from leashline.cli import JOBS, STREAMS, main
from tests.builders import SMALL_MODEL_SETTINGS, write_rows
from tests.compare import read_json_records
from tests.odd_data import make_edge_case_tables


def test_list_prints_every_query_with_its_docstring(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions == {
        name: query.__doc__ for name, query in get_all_queries().items()
    }


def test_query_writes_result_to_output_dir(sample, out_dir):
    main(
        [
            "query",
            "monthly_revenue",
            "--input",
            sample.folder,
            "--output",
            out_dir,
            "--format",
            "json",
        ]
    )
    assert len(read_json_records(f"{out_dir}/monthly_revenue")) == 24


def test_bookings_applies_status_limit_and_walker_options(sample, capsys):
    def list_bookings(*options: str) -> list[str]:
        main(
            [
                "bookings",
                "--input",
                sample.folder,
                "--status",
                "no_show",
                "--limit",
                "3",
                *options,
            ]
        )
        return [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ][1:]

    assert ["no_show" in line for line in list_bookings()] == [True] * 3
    assert [
        line.split("|")[1].strip()
        for line in list_bookings("--walkers", "X", "W0000001")
    ] == [*["W0000001"] * 3, "X"]


def test_roll_back_restores_previous_model_version(surge_run, out_dir, capsys):
    for _ in range(2):
        surge_run.model.save(out_dir)
    main(["roll-back", out_dir])
    assert capsys.readouterr().out.startswith(f"{out_dir}/versions/00001-")


def test_job_requires_and_uses_model_argument(sample, surge_run, out_dir):
    args = [
        "run",
        "price-schedule",
        "--input",
        sample.folder,
        "--output",
        out_dir,
        "--month",
        "12",
    ]
    with pytest.raises(SystemExit, match="needs --surge-model"):
        main(args)
    main([*args, "--surge-model", surge_run.folder])
    assert [slot["month"] for slot in read_json_records(f"{out_dir}/schedule")] == [
        12
    ] * 420


@pytest.mark.parametrize("name", JOBS)
def test_every_job_writes_output(
    name, odd, demand_run, surge_run, out_dir, monkeypatch
):
    for func_name in ("train_demand_model", "full_refresh"):
        monkeypatch.setattr(
            cli, func_name, partial(getattr(cli, func_name), **SMALL_MODEL_SETTINGS)
        )
    model_args = [
        "--demand-model",
        demand_run.folder,
        "--surge-model",
        surge_run.folder,
    ]
    main(["run", name, "--input", odd.folder, "--output", out_dir, *model_args])
    assert any(Path(out_dir).rglob("part-*"))


@pytest.mark.parametrize("name", STREAMS)
def test_every_stream_processes_available_data_and_stops(
    name, odd, surge_run, tmp_path, out_dir
):
    for table_name, rows in make_edge_case_tables().items():
        write_rows(tmp_path / table_name / "first.parquet", table_name, rows)
    path_args = ["--inbox", str(tmp_path), "--input", odd.folder, "--output", out_dir]
    main(["stream", name, *path_args, "--surge-model", surge_run.folder])
    assert any(Path(out_dir).rglob("part-*"))
    assert not odd.spark.streams.active
