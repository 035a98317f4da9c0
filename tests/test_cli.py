from __future__ import annotations

import pytest

from sobremesa.cli import JOBS, main
from sobremesa.sources import Store


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_result(spark, awkward, output):
    assert (
        main(
            ["co_purchase_top", "--source", awkward, "--result", output, "--limit", "2"]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 2


def test_changes_option_reads_tables_with_requests_applied(spark, source, output):
    signup = {
        "kind": "create_user",
        "body": {"email": "new@x.invalid", "nombre": "Nueva"},
    }
    path_args = [
        "--source",
        source(users=[{}], api_requests=[signup]),
        "--output",
        output,
    ]
    assert (
        main(["user_signups", *path_args])
        == main(["dim_user_load", *path_args, "--changes", output])
        == 0
    )
    assert Store(spark, output).count("dim_user") == 2
