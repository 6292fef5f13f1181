"""Helpers for generating synthetic readings in bulk and counting the rows an action shuffles."""

from uuid import uuid4

from fleetlake.operators.readings import silver_readings
from fleetlake.schemas import MEASURES
from fleetlake.sources.scratch import materialize
from tests.builders import at, make_batch, day

N_DEVICES = 100
N_ROWS = 288 * N_DEVICES


def make_full_day_batch(spark):
    """Build a single-file batch with a full day of readings for every device."""
    df = spark.range(N_ROWS, numPartitions=1).selectExpr(
        "concat('D', id div 288) AS device_id",
        f"timestamp_seconds({int(at(10, '00:00').timestamp())} + id % 288 * 300) AS ts",
        *(f"int(80 + id % 7) AS {name}" for name in MEASURES),
        f"DATE'{day(10)}' AS dt",
    )
    owners = {f"D{i}": "U1" for i in range(N_DEVICES)}
    return make_batch(spark, owners=owners, days=[10])._replace(
        readings=materialize(df)
    )


def make_full_day_silver(spark):
    batch = make_full_day_batch(spark)
    return materialize(silver_readings(batch.readings, batch.devices).coalesce(1))


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total shuffle write records of its Spark jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    assert stages
    # Skipped stages are evicted from the status store first; they wrote no shuffle records.
    retained_stages = filter(tracker.getStageInfo, stages)
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in retained_stages
    )
