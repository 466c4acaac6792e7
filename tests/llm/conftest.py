import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def frame(spark):
    """Create a DataFrame from tuples, using the document schema by default."""

    def create_df(rows, schema="doc_id long, text string"):
        schema = StructType.fromDDL(schema)
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema))
        )

    return create_df


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    """Return the directory of the 1,000-document sample corpus."""
    return str(data_dir / "sf0.01")
