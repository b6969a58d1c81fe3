"""End-to-end tests that chain CLI commands into typical workflows."""

import json
import shlex
from datetime import datetime

import pytest

from martwright import cli
from martwright.functions.rules import ISSUED
from martwright.mart.lake import MartLake
from martwright.payments.changes import PaymentReplica
from martwright.schemas import (
    PAYMENT_CHANGES_SCHEMA,
    PAYMENTS_SCHEMA,
    SOURCE_TABLE_SCHEMAS,
)
from martwright.sources.card_extracts import LAYOUTS
from martwright.streaming.cards import OrderIssues
from martwright.streaming.payments import PaymentSessions
from tests.card_rows import DAY_1, land, mart_row
from tests.support import to_multiset, list_data_files, table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""

    def run_command(command: str) -> str:
        cli.main(shlex.split(command.replace("~", str(tmp_path))), spark)
        return capsys.readouterr().out

    return run_command


def test_generated_feed_to_sql_model_end_to_end(spark, tmp_path, run):
    for first_row in (1, 6):
        run(f"generate-feed --feed ~/feed --day 2024-08-01 --first-row {first_row}")
        run(
            "load-payments --feed ~/feed --table cli.paid --quarantine ~/bad --checkpoint ~/run"
        )
    (tmp_path / "model.sql").write_text(
        "SELECT count(*) AS payments FROM IDENTIFIER(:source)"
    )
    variables = json.dumps([{"source": "cli.paid"}])
    run(
        f"run-model --sql-file ~/model.sql --table cli.counted --variables '{variables}'"
    )
    assert spark.table("cli.counted").first().payments == 15

    rule = {
        "kind": "accepted_values",
        "table": "cli.paid",
        "column": "currency",
        "values": ["USD"],
    }
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    run("check-tables --rules ~/rules.json --failures ~/failing")
    failures_df = spark.read.parquet(
        f"{tmp_path}/failing/accepted_values-cli.paid-currency"
    )
    assert to_multiset(failures_df) == to_multiset(
        spark.table("cli.paid").where("currency = 'GBP'")
    )


def test_compact_preserves_partition_directory_names(spark, tmp_path, run):
    df = spark.range(0, 9, numPartitions=3).selectExpr("id", "'007' AS code")
    df.write.partitionBy("code").parquet(f"{tmp_path}/t")
    assert run("compact --folder ~/t --partition-column code --sort-by id").startswith(
        "rewrote 1 "
    )
    assert [file.parent.name for file in list_data_files(tmp_path / "t")] == [
        "code=007"
    ]


def test_extract_files_are_validated_ingested_and_backfilled(spark, tmp_path, run):
    land(tmp_path / "in", DAY_1, ["01", "02"])
    run("validate-extracts --landing ~/in --output ~/report")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/report"), "accepted_lines"
    ) == to_multiset([(2,)] * 3)
    run("ingest-extracts --landing ~/in --target ~/typed --quarantine ~/damaged")
    assert spark.read.parquet(f"{tmp_path}/typed/transactions").count() == 2

    orders_path, statuses_path, transactions_path = (
        f"~/in/{layout.file_name(DAY_1)}" for layout in LAYOUTS
    )
    file_args = f"--orders {orders_path} --statuses {statuses_path} --transactions {transactions_path}"
    run(f"backfill --first 2024-07-01 --last 2024-08-01 {file_args} --lake ~/lake")
    expected = [mart_row(DAY_1, "01"), mart_row(DAY_1, "02")]
    assert to_multiset(MartLake(spark, f"{tmp_path}/lake").read()) == to_multiset(
        expected
    )


def test_streaming_commands_update_tables_from_source_directories(spark, tmp_path, run):
    event_time = datetime(2024, 8, 1, 12)
    source_rows = {
        "payments": {"user_id": "u", "payment_ts": event_time},
        "cards": {"card_num_md5": "a", "card_order_dt": event_time},
        "card_status": {
            "card_num_md5": "a",
            "status": ISSUED,
            "status_datetime": event_time,
        },
    }
    for name, row in source_rows.items():
        table(spark, SOURCE_TABLE_SCHEMAS[name], [row]).write.parquet(
            f"{tmp_path}/{name}"
        )

    run(
        "follow --live-table sessions --source ~/payments --target ~/sessions --checkpoint ~/one"
    )
    sessions = PaymentSessions(spark, f"{tmp_path}/sessions")
    assert to_multiset(sessions.read()) == to_multiset(
        [("u", event_time, event_time, 1)]
    )
    run(
        "match-issues --orders ~/cards --statuses ~/card_status --target ~/met --checkpoint ~/two"
    )
    assert to_multiset(OrderIssues(spark, f"{tmp_path}/met").read()) == to_multiset(
        [("a", event_time, event_time)]
    )


def test_raw_layer_loads_when_all_urls_fail(spark, tmp_path, run):
    (tmp_path / "urls.txt").write_text("not a url\n\n")
    run("land-api --urls ~/urls.txt --documents ~/documents --output ~/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert to_multiset(
        report_df, "url", "response_id", "failed_responses"
    ) == to_multiset([("not a url", None, 1)])
    run("load-raw --table cli.series --people ~/people")
    assert spark.table("cli.series").count() == 5_000


def test_named_query_prints_or_writes_results(spark, tmp_path, sample_folder, run):
    assert "has_transactions" in run(
        f"query --name landing_calendar --data {sample_folder}"
    )
    run(f"query --name landing_calendar --data {sample_folder} --output ~/calendar")
    assert not spark.read.parquet(f"{tmp_path}/calendar").isEmpty()


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--conf" in capsys.readouterr().out
