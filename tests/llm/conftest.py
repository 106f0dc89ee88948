import pytest

from tests.llm.support import DOCUMENT_SCHEMA, create_edge_case_documents
from tests.support import create_df
from voxmood.sources.scratch import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(create_edge_case_documents(spark).repartition(3))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, DOCUMENT_SCHEMA)
