"""Tables computed from the cleaned store equal those of the jobs run alone."""

import tempfile

from swapkit.plans import reports
from swapkit.sources import store
from tests.frames import assert_same_rows, rows_of_spark


def test_report_tables_equal_their_jobs(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reports.refresh_report_tables(spark, odd, store_root=root)
    counts = {r.report: r.n_rows for r in reports.refresh_report_tables(spark, odd, store_root=root).collect()}
    assert list(counts) == [job.__name__ for job in reports.REPORTS]
    for job in reports.REPORTS:
        alone, written = job(spark, odd), store.read_table(spark, root, job.__name__)
        assert written.columns == alone.columns
        assert_same_rows(rows_of_spark(written), rows_of_spark(alone), alone.columns)
        assert counts[job.__name__] == alone.count()


def test_findings_equal_their_jobs(spark, sf001):
    found = reports.refresh_findings_register(spark, sf001, store_root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    want = []
    for finding, job, row, effect, p_value in reports.FINDINGS:
        alone = job(spark, sf001).where(row).select(effect, p_value).first() or (None, None)
        want.append((finding, *alone, None if alone[1] is None else alone[1] < 0.05))
    assert_same_rows(rows_of_spark(found), want, found.columns, rel=1e-6)
