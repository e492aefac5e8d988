"""Tests for the command-line interface."""

import inspect
import re
from pathlib import Path

import pytest

from reelrank import cli
from reelrank.sources.tables import Table
from tests.examples import write_input_files
from tests.support import get_sample_data_dir, collect_sorted


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command_line: cli.main(command_line.split())


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_help_includes_description(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert inspect.getdoc(cli.JOBS[name]).split()[0] in capsys.readouterr().out


def test_statistics_job_reads_load_job_output(spark, tmp_path, command):
    movies_path, ratings_path, tags_path = (
        table.path for table in write_input_files(tmp_path)
    )
    command(
        f"""load --movie-lines {movies_path} --rating-lines {ratings_path} --tag-lines {tags_path} --strict
            --output {tmp_path}/store --output-format orc --search-export {tmp_path}/search"""
    )
    command(f"""statistics --ratings {tmp_path}/store/ratings --ratings-format orc
            --movies {tmp_path}/store/movies --movies-format orc --labels Sci-Fi
            --output {tmp_path}/charts --output-format json""")
    charts_df = spark.read.json(f"{tmp_path}/charts/genre_charts")
    assert collect_sorted(charts_df.selectExpr("genre", "recs.mid")) == [
        ("Sci-Fi", [1])
    ]


def test_query_command_prints_named_query_result(command, capsys):
    command(f"query --name rating_summary --data-dir {get_sample_data_dir('sf0.001')}")
    assert "n_ratings" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(
        cli.query_functions()
    )
