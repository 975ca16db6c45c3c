"""Config overrides that exercise large-table code paths on small test data."""

import pytest

from ticketloom.llm.blocks import BLOCK_BYTES_CONF_KEY
from ticketloom.runtime import MAX_GROUP_ROWS_SETTING


@pytest.fixture
def tiny_tasks(configure) -> None:
    """Force many blocks, buckets, tiles and ranges, split hot keys, and limit broadcasting."""
    configure(BLOCK_BYTES_CONF_KEY, 16_000)
    configure(MAX_GROUP_ROWS_SETTING, 150)
    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
