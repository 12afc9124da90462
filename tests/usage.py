"""Helpers for measuring the resource usage of Spark tasks."""

import json
import tempfile
import tracemalloc
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from rollbook.sinks import workbooks


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with event log metrics for each task in the block."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    folder = Path(tempfile.mkdtemp(dir=folder))
    conf = sc.getConf()
    metrics = []
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "tasks").read_bytes().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def total_shuffle_bytes(tasks):
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


@contextmanager
def workbook_memory(folder):
    """Yield a list that is populated on exit with each workbook write's peak memory in bytes."""
    folder, make_writer, peaks = (
        tempfile.mkdtemp(dir=folder),
        workbooks.workbook_writer,
        [],
    )

    def make_instrumented_writer(headers):
        def write(stream, chunks, *args):
            peak_bytes = sum(len(getattr(chunk, "packed", b"")) for chunk in chunks)
            tracemalloc.start()
            try:
                make_writer(headers)(stream, chunks, *args)
                peak_bytes += tracemalloc.get_traced_memory()[1]
            finally:
                tracemalloc.stop()
            Path(folder, str(peak_bytes)).touch()

        return write

    with mock.patch.object(workbooks, "workbook_writer", make_instrumented_writer):
        yield peaks
    peaks.extend(int(path.name) for path in Path(folder).iterdir())
