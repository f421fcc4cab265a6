"""Delimited files in a partner's dialect: written and read back with the same options.

Records may hold line breaks inside quotes, so a file is read by one task. Files are therefore written
with a bounded number of records each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Records per file, some tens of megabytes.
FILE_RECORDS = 200_000


@dataclass(frozen=True)
class FileFormat:
    """How files separate and quote fields, and whether their first line names the columns."""

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    encoding: str = "UTF-8"
    header: bool = True

    def options(self) -> dict[str, str | bool]:
        return {
            "sep": self.delimiter, "quote": self.quote, "escape": self.escape, "charToEscapeQuoteEscaping": self.escape,
            "encoding": self.encoding, "header": self.header, "lineSep": "\n",
            # Spaces belong to the value, and microseconds to the time.
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        }


def write_delimited(df: DataFrame, path: str, form: FileFormat, file_records: int = FILE_RECORDS) -> None:
    """Write ``df`` as a new folder of delimited files. All fields are quoted; nulls are written as empty text."""
    (df.write.options(**form.options()).option("quoteAll", True).option("emptyValue", "").option("nullValue", "")
     .option("maxRecordsPerFile", file_records).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, form: FileFormat) -> DataFrame:
    """Typed rows from delimited files whose fields are ``schema``'s, in its order. Empty text is null, and
    so is a value that isn't of its column's type."""
    rows = spark.read.schema(schema).options(**form.options()).option("multiLine", True).option("enforceSchema", not form.header).csv(path)
    return rows.select(*(F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                         for f in schema.fields))
