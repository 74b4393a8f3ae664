"""Tables that steps write on the way are removed where their block ends."""

import os

import pytest

from aerolake.plans import load
from aerolake.session import checkpoint_root, staged, temporary_tables


def tables(spark):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "aerolake")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_blocks_remove_their_own_tables(spark):
    kept = staged(spark.range(3), "kept")
    before = tables(spark)
    with temporary_tables(spark):
        with temporary_tables(spark):
            staged(spark.range(4), "inner")
            result = staged(spark.range(5), "result", result=True)
        assert [n.rsplit("-", 1)[0] for n in tables(spark) - before] == ["result"]
        assert result.count() == 5
    with pytest.raises(RuntimeError, match="stopped for the test"), temporary_tables(spark):
        staged(spark.range(4), "inner")
        raise RuntimeError("stopped for the test")
    assert tables(spark) == before and kept.count() == 3


def test_loads_leave_only_their_own_folder(spark, odd, scratch):
    before = tables(spark)
    assert load.insert_if_absent_from(spark, odd, scratch).count() > 0
    assert tables(spark) == before
    assert load.missing_from_store(spark, odd).count() > 0
    assert [n.rsplit("-", 1)[0] for n in tables(spark) - before] == ["missing-from-store"]
