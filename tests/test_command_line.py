"""Tests for running jobs by name from the command line."""

import pyarrow.parquet as pq

from landloom import cli
from landloom.jobs import JOBS
from landloom.plans.inputs import Country


def test_cli_options_match_job_parameters():
    parser = cli.build_parser()
    assert all(parser.parse_args([name, "tables"]).job == name for name in JOBS)
    args = parser.parse_args(["full_refresh", "tables", "--country", "New Land:NEW"])
    assert (args.country, args.out_dir) == (Country("New Land", "NEW"), None)
    args = parser.parse_args(
        ["cluster_by_space", "tables", "--envelope", "-1", "0", "1", "2.5"]
    )
    assert args.envelope == [-1, 0, 1, 2.5]


def test_cli_writes_job_result_to_parquet(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(
        ["largest_cities", data_dir, "--limit", "3", "--result", str(tmp_path / "rows")]
    )
    assert pq.read_table(tmp_path / "rows")["rank"].to_pylist() == [1, 2, 3]
