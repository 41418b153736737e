from datetime import date

import pytest

from funnelhouse.__main__ import main
from funnelhouse.jobs import JOBS, parse_options


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_run_writes_job_tables_and_result(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "run",
            "dim_stage",
            "--data",
            awkward_dir,
            "--out",
            f"{tmp_path}/gold",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert "pk_estagio" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/gold/dim_stage").count()
        == spark.read.parquet(f"{tmp_path}/result").count()
    )


def test_option_types_are_inferred_from_defaults(spark, awkward_dir, tmp_path):
    forecast_options = parse_options(
        JOBS["lead_volume_forecast"], ["first_day=2025-03-01", "n_days=7"]
    )
    assert forecast_options == {"first_day": date(2025, 3, 1), "n_days": 7}
    with pytest.raises(ValueError, match="it has: top"):
        parse_options(JOBS["loss_reasons"], ["limit=1"])

    main(
        [
            "run",
            "export_preview",
            "--data",
            awkward_dir,
            "--set",
            "n_rows=1",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        main(["run", "dim_stage", "--data", "raw"])
    assert "needs --out" in capsys.readouterr().err
