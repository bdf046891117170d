"""Spark settings that force large-scale query plans on small test data."""

import pytest

from chartlake.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES


@pytest.fixture
def as_if_large(set_conf) -> None:
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 3)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    set_conf(HOT_KEY_ROWS, 20)
    set_conf(MAX_BROADCAST_BYTES, 0)
