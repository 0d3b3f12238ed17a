import pyarrow.parquet as pq
import pytest

from casemill.llm.queries import production_encoder
from casemill.llm.tokens import Encoder


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return production_encoder()


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> dict[int, dict]:
    """The 1,000 realistic sample documents, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
