import pytest

from starsift.session import settings


@pytest.fixture(autouse=True)
def three_input_partitions(spark):
    """Split small tables into three partitions rather than one per core, since each task writes a file at every step."""
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        yield
