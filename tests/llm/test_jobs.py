"""Test the corpus jobs against their reference SQL and through the CLI."""

import pytest

from logweir import catalog
from logweir.llm import __main__ as command_line
from logweir.llm import warc
from tests.support import assert_matches_sql


@pytest.mark.parametrize("job", list(filter(catalog.check_sql, command_line.JOBS)))
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert assert_matches_sql(
        job(spark, sample_dir), catalog.check_sql(job), sample_dir
    )


def test_cli_writes_job_output_as_parquet(spark, sample_dir, tmp_path):
    command_line.main(["document_licenses", sample_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1000


def test_cli_writes_warc_derivatives(spark, tmp_path):
    # Synthetic response record.
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:test:1>")]
    (tmp_path / "crawl.warc").write_bytes(
        warc.record(fields, b"HTTP/1.1 200 OK\r\n\r\n<p>Hello")
    )
    command_line.main(["archive_derivatives", f"{tmp_path}/*.warc", f"{tmp_path}/out"])
    assert warc.read(spark, f"{tmp_path}/out").count() == 2
