"""Read and write CSV files in a dialect that round-trips every value.

Strings are quoted, embedded quotes are doubled, and an unquoted empty field is null. Quotes, commas, backslashes,
line breaks and surrounding whitespace are preserved. Because records may span lines, files are not splittable:
large datasets must be delivered as multiple files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tablecare.sources.schemas import as_struct

MALFORMED = "malformed_record"

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on files whose header does not match it.

    The extra ``malformed_record`` column holds the raw text of records that fail to parse, and is otherwise null.
    """
    read_schema = StructType([*as_struct(schema), StructField(MALFORMED, StringType())])
    # Spark reads quoted empty strings as null by default. A nullValue that never occurs in the data prevents this.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": "true",
        "enforceSchema": "false",
    }
    return (
        spark.read.schema(read_schema)
        .options(**_DIALECT, **options, columnNameOfCorruptRecord=MALFORMED)
        .csv(path)
    )
