import os

import pytest


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Reduce the partition count, since the inputs are tiny and every task incurs Python UDF startup overhead."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
