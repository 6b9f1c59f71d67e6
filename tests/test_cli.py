from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.catalog import jobs
from tallyhouse.cli import build_parser, main
from tests.support.rows import account, at, employee, transaction
from tests.support.world import by_key


def test_job_accepts_options_and_does_not_overwrite_output(spark, world, tmp_path):
    world.add(
        bank_accounts=[account("A", "ann")],
        bank_transactions=[transaction("t", "a", "a", 5, created_at=at(days=-1))],
    )
    output = str(tmp_path / "output")
    command = ["account_turnover", "--source", world.source, "--output", output]
    main([*command, "--as-of", "2024-06-30T03:00:00+05:00"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)
    assert by_key(spark.read.parquet(output), "account_id", "turnover_kzt") == {"a": 5}


def test_sql_command_reads_published_tables(world, capsys):
    common_args = [
        "--source",
        world.add(employees=[employee(1)]).source,
        "--store",
        world.store,
    ]
    with pytest.raises(SystemExit):
        main(["raise_and_promote", *common_args])
    assert "--store needs --as-of" in capsys.readouterr().err

    common_args += ["--as-of", "2024-07-01T09:00:00Z"]
    main(["raise_and_promote", *common_args])
    capsys.readouterr()
    main(
        [
            "sql",
            *common_args,
            "--query",
            "SELECT salary FROM employees NATURAL JOIN promotions",
        ]
    )
    assert "55000.00" in capsys.readouterr().out


def test_every_job_is_listed_in_help_and_docs():
    usage = build_parser().format_help()
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in jobs() if name not in usage or f"`{name}`" not in guide
    ] == []
