"""Collect Spark execution metrics for a block of code from a dedicated event log."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory


class WorkloadMetrics:
    """Counts of ``jobs``, ``rows`` read from files, ``shuffled_bytes`` and output rows per plan node.

    ``most_in_a_task`` reports a plan node's maximum output row count in a single task.
    """

    def __init__(self):
        self.jobs = self.rows = self.shuffled_bytes = 0
        self._steps = {}
        self._outputs = Counter()
        self._largest = Counter()

    @property
    def joined(self):
        """Total output row count across all joins."""
        return sum(self.outputs("Join"))

    def outputs(self, name, *substrings):
        """Return nonzero output row counts of nodes whose name contains ``name`` and description all ``substrings``."""
        return [
            self._outputs[accumulator_id]
            for accumulator_id, (node_name, description) in self._steps.items()
            if name in node_name
            and all(substring in description for substring in substrings)
            and self._outputs[accumulator_id]
        ]

    def most_in_a_task(self, name):
        """Return the maximum per-task output row count across plan nodes whose name contains ``name``."""
        return max(
            self._largest[accumulator_id]
            for accumulator_id, (node_name, _) in self._steps.items()
            if name in node_name
        )

    def scanned(self, *columns):
        """Return the total row count of Parquet scans whose read schema includes all ``columns``."""
        return sum(self.outputs("Scan parquet", *(f"{column}:" for column in columns)))

    def record(self, event):
        self.jobs += event["Event"] == "SparkListenerJobStart"
        if "sparkPlanInfo" in event:
            self._record_step(event["sparkPlanInfo"])
        if metrics := event.get("Task Metrics"):
            self.rows += metrics["Input Metrics"]["Records Read"]
            self.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator.get("Name") == "number of output rows":
                    self._outputs[accumulator["ID"]] += int(accumulator["Update"])
                    self._largest[accumulator["ID"]] = max(
                        self._largest[accumulator["ID"]], int(accumulator["Update"])
                    )

    def _record_step(self, node):
        description = node["metadata"].get("ReadSchema") or node["simpleString"]
        for metric in node["metrics"]:
            if metric["name"] == "number of output rows":
                self._steps[metric["accumulatorId"]] = node["nodeName"], description
        for child in node["children"]:
            self._record_step(child)


@contextmanager
def spark_work(spark):
    """Yield a ``WorkloadMetrics`` that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = WorkloadMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        sc.listenerBus().waitUntilEmpty(120_000)
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty(120_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "work").open(encoding="utf-8") as event_log:
            for line in event_log:
                metrics.record(json.loads(line))
