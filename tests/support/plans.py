"""Helpers for reading Spark query plan, stage and shuffle metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def _nodes(plan):
    class_name = plan.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _nodes(plan.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _nodes(plan.plan())
    else:
        yield plan
        for i in range(plan.children().size()):
            yield from _nodes(plan.children().apply(i))


def get_plan_metrics(
    collected_df: DataFrame, node_prefix: str, metric: str
) -> list[int]:
    """Return a metric for each executed plan node whose name starts with ``node_prefix``."""
    nodes = _nodes(collected_df._jdf.queryExecution().executedPlan())
    return [
        n.metrics().apply(metric).value()
        for n in nodes
        if n.nodeName().startswith(node_prefix)
    ]


@contextmanager
def stage_totals(spark: SparkSession) -> Iterator[Counter]:
    """Sum input and shuffle metrics of stages started in the block. The totals are set on exit."""
    sc = spark._jsc.sc()
    tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        if tracker.getStageInfo(stage_id).isDefined():
            stage_data = sc.statusStore().lastStageAttempt(stage_id)
            for metric in ("inputBytes", "inputRecords", "shuffleWriteBytes"):
                totals[metric] += getattr(stage_data, metric)()


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file that a local session has on disk."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
    return sizes
