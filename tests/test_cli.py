from __future__ import annotations

import pytest

from depotlens import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr("depotlens.sources.workspace._intermediates", {})


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())


def test_report_job_reads_load_job_output(spark, small_feeds, tmp_path, capsys):
    load_dir = str(tmp_path / "loaded")
    report_dir = str(tmp_path / "report")
    cli.main(
        [
            "load_supply_items",
            "--source",
            small_feeds,
            "--output",
            load_dir,
            "--rows",
            "1",
        ]
    )
    assert "item_name" in capsys.readouterr().out
    cli.main(
        [
            "lowest_stock_items",
            "--source",
            load_dir,
            "--loaded",
            "--k=3",
            "--save-to",
            report_dir,
        ]
    )
    assert spark.read.parquet(report_dir).count() == 3


def test_rejects_option_value_with_invalid_type(small_feeds, capsys):
    with pytest.raises(SystemExit):
        cli.main(["overdue_maintenance", "--source", small_feeds, "--cut-off", "soon"])
    assert "--cut-off" in capsys.readouterr().err
