"""Repeated runs with kept state, and the command-line entry point."""

from __future__ import annotations

from carefold.__main__ import main
from carefold.plans import documents
from carefold.sources.workspace import run_folder


def test_second_scheduled_pass_reads_nothing_and_keeps_marks(spark, sf0001):
    state = run_folder(spark, "scheduled-twice")
    first = {r.job: r for r in documents.run_scheduled_jobs(spark, sf0001, state).collect()}
    second = {r.job: r for r in documents.run_scheduled_jobs(spark, sf0001, state).collect()}
    assert set(first) == set(second) and all(first[j].rows > 0 for j in first)
    assert all(second[j].rows == 0 for j in second)
    assert all(second[j].documents in (None, 0) for j in second)
    assert all(second[j].mark_ts is None and second[j].mark_key is None for j in second)


def test_command_line_runs_report_and_sync(spark, sf0001, capsys):
    out = run_folder(spark, "cli")
    main(["report", "--tables", sf0001, "--output", f"{out}/report"], spark=spark)
    assert spark.read.parquet(f"{out}/report").count() > 0
    main(["static", "--tables", sf0001, "--state", f"{out}/state"], spark=spark)
    assert "clinician_master" in capsys.readouterr().out
