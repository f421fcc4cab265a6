"""Read files with inferred or declared column types.

``read_inferred`` hands every option to Spark's reader (format, header,
schema inference, delimiter, ...). ``read_typed`` reads delimited text files,
binds each file's fields by its own header (names compared case-insensitively,
so files with reordered columns still load correctly) and casts columns by
declared name, never by position.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.text import integer_or_null
from tablecheck.sources.csv_lines import ParsedLines, parse_lines, read_line_files, scan_columns, strip_cr

_INTEGER_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long")


def read_inferred(spark: SparkSession, path: str, format: str = "csv", header: bool = True,
                  infer_schema: bool = True, **options) -> DataFrame:
    """Spark's reader with header and type inference; all other options are forwarded.

    CSV files with different headers are read apart and joined by column name, as the reader itself
    takes the first header for all files. A column that files disagree on becomes text.
    """
    reader = (spark.read.format(format).option("header", header).option("inferSchema", infer_schema).options(**options))
    if format != "csv" or not header:
        return reader.load(path)
    groups = files_by_header(spark, path)
    if len(groups) < 2:
        return reader.load(path)
    parts = [reader.option("basePath", path).load(files) for files in groups]
    types: dict[str, set[str]] = {}
    for part in parts:
        for name, dtype in part.dtypes:
            types.setdefault(name.upper(), set()).add(dtype)
    mixed = {name for name, found in types.items() if len(found) > 1}
    parts = [part.select(*[F.col(f"`{c}`").cast("string").alias(c) if c.upper() in mixed else F.col(f"`{c}`")
                           for c in part.columns]) for part in parts]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files below ``path``, one list for each distinct first line."""
    lines = scan_columns(spark.read.option("lineSep", "\n").text(path)).where("_start = 0")
    first = (lines.withColumn("_id", F.monotonically_increasing_id()).groupBy("_path")
             .agg(F.min_by("line", "_id").alias("header")))
    groups = first.groupBy(strip_cr(F.col("header"))).agg(F.sort_array(F.collect_list("_path")).alias("files"))
    # One name per file. File URLs come back escaped.
    return sorted([unquote(file) for file in row["files"]] for row in groups.collect())


def cast_by_name(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to declared types by name. Integer text must be an optional sign
    and digits (surrounding spaces allowed); anything else, or an out-of-range value,
    becomes null, as does any value that does not cast."""
    casts = {}
    for name, dtype in types.items():
        if dtype.lower() in _INTEGER_TYPES:
            casts[name] = integer_or_null(F.col(name)).cast(dtype)
        elif dtype.lower() not in ("string", "str"):
            casts[name] = F.col(name).try_cast(dtype)
    return records.withColumns(casts)


def read_typed_lines(lines: DataFrame, types: Mapping[str, str], null_values: Sequence[str] = (),
                     **dialect) -> tuple[DataFrame, ParsedLines]:
    """Typed records from a lines table (file_name, line_no, line), and the parse itself
    (malformed lines, headers) for the caller to keep aside."""
    parsed = parse_lines(lines, list(types), null_tokens=null_values, **dialect)
    return cast_by_name(parsed.records, types), parsed


def read_typed(spark: SparkSession, folder: str, types: Mapping[str, str], null_values: Sequence[str] = (),
               encoding: str = "UTF-8", **dialect) -> tuple[DataFrame, ParsedLines]:
    """Typed records from the delimited files in ``folder``. ``dialect`` takes the options
    delimiter, quote, escape and header of ``csv_lines.Dialect``."""
    return read_typed_lines(read_line_files(spark, folder, encoding), types, null_values, **dialect)
