import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from merchlake.llm.frames import BROADCAST_BYTES_SETTING
from merchlake.llm.jobs import load_corpus_tokenizer
from merchlake.llm.tokenizer import DocumentTokenizer
from merchlake.operators.skew import SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session that splits small inputs into many partitions and batches, salts joins and never broadcasts."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, 10)
    session.conf.set(BROADCAST_BYTES_SETTING, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.fixture(scope="session")
def tokenizer() -> DocumentTokenizer:
    return load_corpus_tokenizer()


@pytest.fixture(scope="session")
def medium_lake() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
