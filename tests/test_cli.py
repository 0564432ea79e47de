"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from salesmetrics.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    jobs = available_jobs()
    assert len(out) == len(jobs) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_runs_a_job_and_writes_its_result(spark, small_dir, scratch):
    target = f"{scratch}/out"
    assert main(["region_summary", small_dir, "--out", target]) == 0
    assert spark.read.parquet(target).count() >= 1
