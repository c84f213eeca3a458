"""How often jobs read the events, and what they hold of them."""

from pyspark.sql import functions as F

from swapkit.plans import inference, riders
from swapkit.plans.workspace import Workspace


def test_cleaning_shuffles_little_besides_the_events(spark, sf001):
    events = Workspace(spark, sf001).events
    node = events._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Window":
        node = node.children().head()
    assert node.children().head().output().length() <= len(events.columns) + 3


def counted_events(spark, data_dir):
    """A workspace, its number of events, and how many of them jobs have read."""
    w, seen = Workspace(spark, data_dir), spark.sparkContext.accumulator(0)

    def count(event_id):
        seen.add(1)
        return True

    events = w.events.count()
    w.events = w.events.filter(F.udf(count, "boolean")("event_id"))
    return w, events, seen


def test_rider_jobs_share_their_windows(spark, sf001):
    w, _, seen = counted_events(spark, sf001)
    assert riders.retention_cohorts(spark, w).count() > 0
    read = seen.value
    assert riders.retention_activity_30d(spark, w).count() > 0
    assert 0 < read == seen.value


def test_regression_reads_events_once(spark, sf001):
    w, events, seen = counted_events(spark, sf001)
    assert inference.wave_joint_regression(spark, w).count() > 0
    assert 0 < seen.value <= events


def test_comovement_keeps_the_months(spark, sf001):
    assert inference.monthly_comovement(spark, sf001).inputFiles() == []
