"""Tests for concurrent writes and their ordering guarantees."""

from __future__ import annotations

import threading
import time

import pytest
from carbontally.schemas import ORGANIZATIONS, SUBMISSIONS
from carbontally.session import meanwhile
from tests.support import Stop

READING_JSON = '{"organizationId":1,"value":5}'


def test_background_task_runs_concurrently_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)
    observed_values = []

    def record_property(name):
        barrier.wait()
        observed_values.append(sc.getLocalProperty(name))

    sc.setLocalProperty("owner", "caller")
    try:
        with meanwhile(spark, record_property, "owner"):
            barrier.wait()
    finally:
        sc.setLocalProperty("owner", None)
    assert observed_values == ["caller"]


def test_failed_block_waits_for_background_task_and_raises_its_own_error(spark):
    finished = []

    def fail_after_delay():
        time.sleep(0.2)
        finished.append(True)
        raise Stop("in the step")

    with pytest.raises(Stop, match="in the block"), meanwhile(spark, fail_after_delay):
        raise Stop("in the block")
    assert finished
