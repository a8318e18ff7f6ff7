"""Session settings scoped to a block, and tables staged once."""

import pytest

from shelfrank.workspace import Stages, checkpoint_root, session_settings

KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def test_settings_restored_after_block(spark):
    spark.conf.set(KEY, "true")
    with session_settings(spark, {KEY: "false"}):
        assert spark.conf.get(KEY) == "false"
    assert spark.conf.get(KEY) == "true"


def test_unset_setting_unset_again_even_after_error(spark):
    key = "spark.sql.shelfrank.test.setting"
    assert spark.conf.get(key, None) is None
    with pytest.raises(ValueError):
        with session_settings(spark, {key: "on"}):
            assert spark.conf.get(key) == "on"
            raise ValueError("inside the block")
    assert spark.conf.get(key, None) is None


def test_staged_table_built_once(spark):
    stages = Stages(spark, checkpoint_root(spark))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    first = stages.table("five", build)
    second = stages.table("five", build)
    assert len(calls) == 1
    assert sorted(r["id"] for r in first.collect()) == sorted(r["id"] for r in second.collect()) == [0, 1, 2, 3, 4]
