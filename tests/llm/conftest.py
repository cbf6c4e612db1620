import pytest

from flightloom.session import session_settings


@pytest.fixture(autouse=True)
def small_batches(spark):
    """Shrink Arrow batches so groups span batch boundaries, and disable automatic broadcasts."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    with session_settings(spark, settings):
        yield
