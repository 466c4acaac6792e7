"""Lossless reading and writing of CSV in database export format.

Null is an unquoted empty field and the empty string is a quoted one. Quotes are escaped by
doubling, backslashes are literal, and whitespace and line breaks are preserved. Since a record
may span lines, files are not splittable, so a large export should consist of many files.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RAW_RECORD = "raw_record"
RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads a quoted field as null if it equals the null marker, which by default loses
# empty strings. With a marker no database string can contain, only unquoted empty fields are null.
_UNUSED_NULL_MARKER = "\0null\0"


def write_csv(df: DataFrame, path: str) -> int:
    """Export to a new directory and return the row count, as a control total for the load."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.options(
        **_CSV_OPTIONS,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
        timeZone="UTC",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export whose headers must match ``schema``.

    The text of each malformed record is kept in an added ``raw_record`` column.
    """
    return (
        spark.read.schema(StructType([*schema, StructField(RAW_RECORD, StringType())]))
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            timeZone="UTC",
            nullValue=_UNUSED_NULL_MARKER,
            columnNameOfCorruptRecord=RAW_RECORD,
        )
        .csv(path)
    )
