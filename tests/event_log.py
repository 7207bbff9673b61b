"""Capture Spark events and task metrics for part of a test using a dedicated event log."""

import json
import tempfile
from pathlib import Path


def capture_events(spark, action):
    context, jvm = spark._jsc.sc(), spark._jvm
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (log_dir / "log").read_bytes().splitlines()]


def capture_task_metrics(spark, action):
    return [
        event["Task Metrics"]
        for event in capture_events(spark, action)
        if "Task Metrics" in event
    ]


def count_rows_read(spark, action):
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in capture_task_metrics(spark, action)
    )
