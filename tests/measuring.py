"""Collect input and shuffle metrics from Spark tasks."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the ``read`` and ``shuffled`` row counts and ``shuffled_bytes``.

    ``most_sent`` and ``most_received`` are the maximum shuffle records written and read by any single task.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = sc.dagScheduler().nextJobId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    store, stage_ids = sc.statusStore(), set()
    for job_id in range(first_job_id, sc.dagScheduler().nextJobId()):
        stage_ids.update(map(int, store.job(job_id).stageIds().mkString(" ").split()))
    for stage in map(store.lastStageAttempt, stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
        if (
            stage.shuffleWriteRecords() > metrics["most_sent"]
            or stage.shuffleReadRecords() > metrics["most_received"]
        ):
            tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
            for task_metrics in (
                tasks.apply(index).taskMetrics() for index in range(tasks.size())
            ):
                if task_metrics.isDefined():
                    writes = task_metrics.get().shuffleWriteMetrics()
                    reads = task_metrics.get().shuffleReadMetrics()
                    metrics |= Counter(
                        most_sent=writes.recordsWritten(),
                        most_received=reads.recordsRead(),
                    )
