import os

import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Use few shuffle partitions, since corpus jobs have many stages and test tables are small."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture
def cluster(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Treat every lookup table as too large to broadcast."""
    monkeypatch.setattr("rollbook.operators.joins.BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
