"""Capture the query plans Spark executes within a code block, using a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class ExecutedPlans:
    """The final plan of every executed query, including those that write published tables."""

    def __init__(self) -> None:
        self.plans: dict[int, dict] = {}
        self.updated_metrics: set[int] = set()

    def nodes(self) -> Iterator[dict]:
        stack = list(self.plans.values())
        while stack:
            yield (node := stack.pop())
            stack += node["children"]

    def scans_of(self, table_name: str) -> int:
        scan_metric_ids = {
            metric["accumulatorId"]
            for node in self.nodes()
            if f"/{table_name}.parquet" in node["metadata"].get("Location", "")
            for metric in node["metrics"]
            if metric["name"] == "number of files read"
        }
        return len(scan_metric_ids & self.updated_metrics)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutedPlans]:
    """Record the plans executed in the block. The yielded object is populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    executed_plans = ExecutedPlans()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield executed_plans
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        for event in (
            json.loads(line) for line in log_file if ".sql.execution." in line[:60]
        ):
            if "sparkPlanInfo" in event:
                executed_plans.plans[event["executionId"]] = event["sparkPlanInfo"]
            executed_plans.updated_metrics.update(
                metric_id for metric_id, _ in event.get("accumUpdates", ())
            )
