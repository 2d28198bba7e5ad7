"""Stages that can be rerun, and models that outlive the job that fitted them."""

from __future__ import annotations

import tempfile

import pytest

from tarmac.plans.ingest import flights_ingest
from tarmac.sources.stages import current_version, publish_stage, read_stage, write_stage


def test_a_rerun_leaves_one_current_stage(spark, small_dir):
    root = tempfile.mkdtemp(prefix="tarmac-test-stage-")
    first = flights_ingest(spark, small_dir, root)
    old = current_version(spark, root)
    again = flights_ingest(spark, small_dir, root)
    assert current_version(spark, root) != old
    assert read_stage(spark, root).count() == again.count() == first.count()


def test_a_stopped_run_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="tarmac-test-stage-")
    with pytest.raises(FileNotFoundError):
        read_stage(spark, root)
    for n in range(1, 12):
        publish_stage(spark.range(n), root)
    write_stage(spark.range(99), f"{root}/run-stopped")  # written, but never made current
    assert read_stage(spark, root).count() == 11
