"""Fault injection helpers that simulate a crash at a given write, or shuffle output loss from a failed executor."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from airlens.sources.folders import Folder


@contextmanager
def crash_before_publishing(path_part: str) -> Iterator[None]:
    """Simulate a crash before files are committed to a path containing ``path_part``, and assert the block fails."""
    original_rename_to = Folder.rename_to

    def crash_or_rename(folder: Folder, target: Folder) -> None:
        if path_part in target.path:
            raise OSError("simulated crash")
        original_rename_to(folder, target)

    with mock.patch.object(Folder, "rename_to", crash_or_rename), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Drop the map output of each shuffle in the block once, soon after it appears, to force recomputation."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    dropped_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_shuffle_output(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - dropped_ids:
                # Spark may have cleaned up the shuffle in the meantime.
                with suppress(Py4JJavaError):
                    if tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                        dropped_ids.add(shuffle_id)

    thread = threading.Thread(target=drop_shuffle_output, args=[get_shuffle_ids()])
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert dropped_ids
