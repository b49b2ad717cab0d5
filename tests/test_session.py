from __future__ import annotations

from contextlib import ExitStack

import pytest

from cupel.session import run_concurrently, temporary_conf

CONF_KEY = "spark.cupel.example"


def test_overlapping_temporary_conf_contexts_restore_original_value(spark):
    with ExitStack() as stack:
        with temporary_conf(spark, CONF_KEY, "on"):
            stack.enter_context(temporary_conf(spark, CONF_KEY, "on"))
        assert spark.conf.get(CONF_KEY) == "on"
    assert spark.conf.get(CONF_KEY, None) is None


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
