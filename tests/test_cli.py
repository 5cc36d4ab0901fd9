"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from coursemill.cli import build_parser, main
from coursemill.jobs import JOBS
from tests.support.compare import assert_rows
from tests.support.zones import make_change, append_file, write_zone


def test_help_and_readme_list_every_job():
    readme = Path(__file__).parents[1] / "README.md"
    for text in (build_parser().format_help(), readme.read_text(encoding="utf-8")):
        assert [name for name in JOBS if name not in text] == []


def test_output_and_date_options_are_required(capsys):
    with pytest.raises(SystemExit):
        main(["course_dim_republish", "--raw", "anywhere"])
    assert "required: --output, --first-day, --last-day" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_passes_typed_options_to_job(tmp_path):
    zone = write_zone(tmp_path / "raw", specialities=[make_change(1, espcod="a")])
    options = ["--output", str(tmp_path), "--run-time", "2025-03-31T22:00-03:00"]
    main(["course_dim_full_build", "--raw", zone, *options])
    assert (tmp_path / "id_sistema_origem=2/year=2025/month=4/day=1").is_dir()


def test_accepts_per_table_paths_and_saves_result(spark, tmp_path):
    path = append_file(
        tmp_path, "ed_history", [make_change(1), make_change(1), make_change(2)]
    )
    path_args = f"--table ed_history {path} --output {tmp_path}/out --save-result {tmp_path}/result"
    main(["stream_deduplicate_changes", *path_args.split(), "--files-per-batch", "1"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result").select("change_id"), [(1,), (2,)]
    )
