"""Tests for the command-line interface."""

import pytest

from fleetmart import cli
from tests.rows import flight, make_aircraft_rows, write_source_tables


def test_options_are_derived_from_job_parameters():
    parse_args = cli.build_parser().parse_args
    args = parse_args(["least_reliable_aircraft", "extracts", "--worst", "5"])
    assert (args.source, args.worst, args.min_cycles) == ("extracts", 5, 10)
    assert parse_args(["fleet_kpis", "extracts", "--by", "model", "year"]).by == [
        "model",
        "year",
    ]


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "The nightly job" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_saves_report_as_csv(tmp_path):
    aircraft_rows = make_aircraft_rows(("XY-AAA", "Swift"))
    source = write_source_tables(
        tmp_path, aircraft_lookup=aircraft_rows, flights=[flight()]
    )
    options = ["--by", "model", "--kpis", "cycles", "tdr", "--format", "csv"]

    cli.main(["fleet_kpis", source, *options, "--save-to", str(tmp_path / "report")])

    (csv_path,) = (tmp_path / "report").glob("*.csv")
    assert csv_path.read_text().splitlines() == ["model,cycles,tdr", "Swift,1,100.0"]
