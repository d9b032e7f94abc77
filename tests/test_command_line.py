"""The command line runs jobs by name and keeps earlier results."""

import pytest

from lapsewatch import jobs
from lapsewatch.__main__ import find_job, main


@pytest.mark.parametrize("name", ["load_report", "written_table", "LapseReport", "_read", "no_such_job"])
def test_only_jobs_can_be_run(name):
    with pytest.raises(SystemExit, match="unknown job"):
        find_job(name)


def test_job_result_is_written_and_replaced(spark, data_root, scratch):
    data = f"{data_root}/odd"
    for threshold in ("30", "60"):
        main(["job", "rule_split_counts", data, scratch, "--today", "2026-07-10", "--threshold", threshold])
    written = spark.read.parquet(f"{scratch}/rule_split_counts")
    assert sorted(written.collect()) == sorted(jobs.rule_split_counts(spark, data).collect())
