"""End-to-end CLI tests, from argument parsing to output tables."""

import csv
import shlex

import pytest

from orderloom import read_stored
from orderloom.cli import main
from orderloom.plans.sales.listing import HEADINGS
from tests.comparing import assert_same_rows, run_reference_query

YEAR_ARGS = "--from 2024-01-01 --to 2024-12-31 --as-of 2024-12-31"


@pytest.fixture
def run(spark, messy, tmp_path):
    """Run a command on the messy tenant and return its output directory."""

    def run_command(command_line):
        main(
            [
                *shlex.split(command_line),
                "--source",
                str(messy),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        return tmp_path / "out"

    return run_command


def test_list_describes_the_reports(capsys):
    main(["list"])
    assert "Each bundle's direct components" in capsys.readouterr().out


def test_rerun_overwrites_sales_list_and_export_writes_csv_headers(
    spark, run, messy, tmp_path
):
    run("sales-list --from 2024-01-01 --to 2024-01-31 --locations 11")
    output_dir = run(f"sales-list {YEAR_ARGS}")
    expected = run_reference_query("sales_list", messy)
    assert_same_rows(read_stored(spark, output_dir), expected)

    main(
        [
            "export",
            "--table",
            str(output_dir),
            "--headings",
            "--output",
            str(tmp_path / "csv"),
        ]
    )
    exported_count = 0
    for path in (tmp_path / "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == list(HEADINGS.values())
        exported_count += len(records)
    assert exported_count == len(expected)


def test_report_accepts_parameters(spark, run):
    date_args = "--set first_day=2024-10-02 --set last_day=2024-10-03"
    rows = read_stored(spark, run(f"report order_backlog_daily {date_args}")).collect()
    assert {str(row.backlog_day) for row in rows} == {"2024-10-02", "2024-10-03"}


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("report reportable_orders", "period is required"),
        ("report booking_flag --set top=3", "no parameter top"),
        ("labels --records records.json", "needs --orders"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(line)


def test_labels_command_writes_labels_and_quarantines_invalid_records(
    spark, run, tmp_path
):
    output_dir = run("labels --bundles --orders 1 9999 --other-brand house")
    assert {
        row.logo_store for row in read_stored(spark, output_dir / "labels").collect()
    } == {"house"}
    assert read_stored(spark, output_dir / "quarantine").collect() == []

    (tmp_path / "records.json").write_text("{}")
    run(f"labels --orders 1 --records {tmp_path / 'records.json'}")
    assert read_stored(spark, output_dir / "labels").collect() == []
    assert read_stored(spark, output_dir / "quarantine").collect() == [
        (1, "bad_shape", "{}")
    ]


def test_stream_output_matches_reference(spark, run, messy):
    stored_df = read_stored(spark, run("stream order-profit") / "orders")
    assert_same_rows(stored_df, run_reference_query("stream_order_profit", messy))
