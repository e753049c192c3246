import pyarrow.parquet as pq
import pytest

from skyledger import cli
from skyledger.catalog import all_queries
from tests.support import at_hour, landed_row, make_payload


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns (exit code, stdout)."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: (cli.main([str(arg) for arg in args]), capsys.readouterr().out)


def test_refine_backfill_and_sql_share_persisted_layers(command, lake, deliver):
    deliver(landed_row("A", 0, make_payload(12.25), 1))
    assert command("refine", "--root", lake.root)[0] == 0
    assert command("superseded", "--root", lake.root) == (0, "")
    assert command("backfill", "--root", lake.root, "2024-03-01", "2024-03-01")[0] == 0
    assert len(command("superseded", "--root", lake.root)[1].splitlines()) == 2
    statement = "SELECT avg_temp_c FROM weather.gold"
    assert (
        "|12.25"
        in command("sql", "--root", lake.root, "--namespace", "weather", statement)[1]
    )


def test_stream_populates_silver_and_gold(command, lake, deliver):
    deliver(landed_row("A", 0, make_payload(), 1))
    assert command("stream", "--root", lake.root)[0] == 0
    assert (lake.silver.read().count(), lake.gold.read().count()) == (1, 1)


def test_monitor_resumes_from_checkpoint(command, lake, deliver):
    deliver(landed_row("A", 0, make_payload(-1), 1))
    assert "active" in command("monitor", "frost", "--root", lake.root)[1]
    deliver(landed_row("A", 0, make_payload(1), 2))
    assert "withdrawn" in command("monitor", "frost", "--root", lake.root)[1]
    assert (
        "/monitors/frost/tables/alerts/"
        in command("superseded", "--root", lake.root)[1]
    )


def test_set_option_overrides_query_parameter(command, odd_dir, tmp_path):
    query_args = [
        "query",
        "gold_restatements",
        "--data",
        odd_dir,
        "--output",
        tmp_path / "out",
    ]
    with pytest.raises(SystemExit, match="no setting moment"):
        command(*query_args, "--set", "moment", "2030-01-01")
    command(*query_args, "--set", "reported_at", "2030-01-01")
    assert pq.read_table(tmp_path / "out").num_rows == 0


def test_lists_queries_and_writes_query_output(command, odd_dir, tmp_path):
    assert len(command("list")[1].splitlines()) == len(all_queries())
    command(
        "query",
        "silver_quality_report",
        "--data",
        odd_dir,
        "--output",
        tmp_path / "out",
    )
    assert pq.read_table(tmp_path / "out").num_rows == 5
