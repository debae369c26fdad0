"""Recommended cluster settings."""

import pytest

from cinerank.settings import recommended_settings


def test_recommended_settings():
    settings = recommended_settings(64, "hdfs:///shared/checkpoints")
    assert settings["spark.sql.shuffle.partitions"] == "64"
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert settings["spark.checkpoint.dir"] == "hdfs:///shared/checkpoints"
    with pytest.raises(ValueError):
        recommended_settings(0)
