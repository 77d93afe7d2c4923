import pytest

from sluiceway.llm import datasets


@pytest.fixture(scope="session")
def vocabulary():
    return datasets.load_bpe_tokenizer()


@pytest.fixture(scope="session")
def piece_model_path():
    return datasets.resolve_tokenizer_path(datasets.PIECE_MODEL_FILE)


@pytest.fixture
def tiny_batches(spark):
    """Use small Arrow batches so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
