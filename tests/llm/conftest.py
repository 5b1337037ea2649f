import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import CONFLICTING_COLUMNS
from traitmill.sources.tables import create_small_dataframe


@pytest.fixture
def documents(spark):
    """Build multi-partition documents from (id, text) pairs, adding conflicting column names."""

    def make_documents(rows):
        docs = create_small_dataframe(
            spark, list(rows), "doc_id bigint, text string"
        ).repartition(3, "text")
        return docs.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})

    return make_documents
