import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(sample) -> list[dict]:
    """Load the documents from the sample dataset."""
    return pq.read_table(f"{sample.tables}/documents.parquet").to_pylist()
