"""The command-line runner lists the jobs and runs one."""

import os

from fieldbill.__main__ import _job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == _job_names()
    assert {"ticket_monthly_kpis", "ingest_ticket_fetch", "reconcile_ledgers"} <= set(listed)


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = os.path.join(tmp_path, "report")
    main(["invoice_monthly", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
