"""End-to-end CLI tests, from a raw log file to reports and analyses."""

from pathlib import Path

import pytest

from logweir import catalog, cli
from logweir.sources import landed
from logweir.sources.sharded_table import read_current
from tests.support import at, line, record, rows


@pytest.fixture
def logweir(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory containing ``access.log``."""
    lines = [
        line(),
        line(at(1), "/b", 404),
        line(at(2), "/b"),
        "noise",
        line(at(days=1)),
    ]
    (tmp_path / "access.log").write_text("\n".join(lines))
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_run_writes_reports_and_feeds_downstream_jobs(spark, logweir, tmp_path):
    path_args = "--topic-folder @/topic --save-dir @/runs --run-id a"
    logweir(f"run @/access.log {path_args} --lines-per-message 2")
    report = Path(tmp_path, "runs/a/reports/top_endpoint_by_weekday.csv")
    assert report.read_text() == "day_of_week,endpoint,count\nSun,/b,2\nMon,/a,1\n"
    logweir("job logging_gaps @/runs/a --set longer_than_seconds=0 --output @/gaps")
    gaps_df = spark.read.parquet(f"{tmp_path}/gaps")
    assert rows(gaps_df.select("gap_seconds")) == [(1,), (1,), (86_398,)]


def test_multiple_consumers_read_same_topic(spark, logweir, tmp_path):
    common_args = "--topic-folder @/topic --delimiter ;; --save-dir @/runs --run-id"
    logweir("publish @/access.log --topic-folder @/topic --delimiter ;;")
    logweir(f"consume {common_args} a --follow --interval 0.1 --idle 0.2")
    logweir(
        f"ingest {common_args} b --mode quarantine --topic-option maxFilesPerTrigger=1"
    )
    logweir(
        f"track daily-counts {common_args} c --history @/runs/b/log_records.parquet"
    )
    logweir(f"archive {common_args} d")
    assert (
        Path(tmp_path, "runs/a/reports/not_found_by_weekday.csv")
        .read_text()
        .endswith("Sun,1\n")
    )
    assert spark.read.parquet(f"{tmp_path}/runs/b/quarantine").count() == 2
    counts_df = read_current(spark, f"{tmp_path}/runs/c/daily_counts")
    assert rows(counts_df.select("endpoint", "requests")) == [
        ("/a", 2),
        ("/a", 2),
        ("/b", 4),
    ]
    assert catalog.jobs()["unpack_messages"](spark, f"{tmp_path}/runs/d").count() == 2


def test_restores_published_file_from_archive(spark, logweir, tmp_path):
    (tmp_path / "web7.log").write_text("b\na\n")
    logweir(
        r"publish @/web7.log --topic-folder @/topic --file-id-pattern web(\d+)\.log"
    )
    logweir("archive --topic-folder @/topic --save-dir @/runs --run-id a")
    logweir("restore @/runs/a/log_messages.parquet @/lines")
    assert rows(spark.read.parquet(f"{tmp_path}/lines")) == [
        (7, 0, 0, "b"),
        (7, 0, 1, "a"),
    ]


def test_summarises_runs_and_expires_records(spark, logweir, tmp_path, capsys):
    logweir("load @/access.log @/runs/a/log_records.parquet")
    logweir("runs @/runs")
    assert "|     a|2024-01-07|        GET|       3|" in capsys.readouterr().out
    for _ in range(2):
        logweir("expire @/retained 2024-01-08 --add 0 @/runs/a/log_records.parquet")
    assert rows(read_current(spark, f"{tmp_path}/retained/records")) == [
        record(at(days=1))
    ]


def test_watch_prints_ingested_row_count(logweir, capsys):
    logweir("watch @/*.log --save-dir @/runs --run-id a")
    assert "|        4|" in capsys.readouterr().out


def test_table_maintenance_commands(spark, logweir, tmp_path):
    (tmp_path / "more.log").write_text("\n".join([line()] * 3))
    logweir("load @/access.log @/loaded")
    logweir("backfill @/more.log @/merged --copy-from @/loaded")
    logweir("compact @/merged @/compacted --dates 2024-01-07")
    logweir("dedupe @/compacted @/cleaned")
    logweir("report @/cleaned @/reports")
    table_names = ("loaded", "merged", "compacted", "cleaned")
    assert [
        landed.read(spark, f"{tmp_path}/{name}").count() for name in table_names
    ] == [4, 6, 5, 3]
    assert len(list(tmp_path.glob("reports/*.csv"))) == 2


@pytest.mark.parametrize(
    "command",
    [
        "report @/log_records.parquet @/out",
        "compact @/log_records.parquet @/out",
        "backfill @/access.log @/log_records.parquet",
        "job landed_row_count @",
    ],
)
def test_rejects_table_missing_required_columns(spark, logweir, tmp_path, command):
    spark.range(3).write.parquet(f"{tmp_path}/log_records.parquet")
    with pytest.raises(ValueError, match="lacks host, log_time"):
        logweir(command)


def test_copy_imports_table_with_different_column_names(spark, logweir, tmp_path):
    source_schema = (
        "host string, timestamp string, method string, endpoint string, protocol string, "
        "status int, content_size int, day_of_week string"
    )
    spark.createDataFrame([record()], source_schema).write.parquet(f"{tmp_path}/theirs")
    logweir("copy @/theirs @/ours")
    assert rows(landed.read(spark, f"{tmp_path}/ours")) == [record()]


def test_jobs_command_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.jobs().keys()


def test_docs_list_every_job_with_description():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    for name, job in catalog.jobs().items():
        assert f"### `{name}`\n\n{catalog.get_job_description(job)}\n" in guide
