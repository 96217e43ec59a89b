"""CSV exports read with a fixed schema.

The exports have a header row, comma separators and double quotes around
fields holding commas, quotes or line breaks, with quotes doubled inside.
A null is an empty unquoted field and empty text is a quoted empty field;
the reader keeps the two apart, and keeps text byte for byte (no trimming).

Files are read in parallel, one or more tasks per file. ``multi_line``
allows quoted line breaks but keeps each file in one task, so exports
that may hold line breaks scale out by being written as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Marker no export contains. Unquoted empty fields are read as this marker
#: and hence as null, while quoted empty fields stay empty text.
_NULL_MARKER = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType,
                    strict: bool = False, multi_line: bool = True) -> DataFrame:
    """Read every CSV file under ``path`` with ``schema`` (no inference).

    The header must name the schema's columns. With ``strict`` a value that
    does not fit its column's type fails the job instead of becoming null.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("nullValue", _NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .csv(path))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` in the export format that ``read_csv_export`` reads."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))
