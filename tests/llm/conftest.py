from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from crowdgauge.session import spark_settings
from tests.llm.support import MULTI_PARTITION_CONF


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs."""
    with spark_settings(spark, MULTI_PARTITION_CONF):
        yield
