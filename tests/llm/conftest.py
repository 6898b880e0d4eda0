"""Spark settings for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallybook.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use three uncoalesced shuffle partitions so even small inputs cross partition boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
