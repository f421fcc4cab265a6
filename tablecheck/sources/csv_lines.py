"""Parse raw CSV lines (file_name, line_no, line) into records, in Spark.

Every line parses on its own, so parsing is a projection: a Java regular
expression splits fields (a field that starts with a quote runs to its closing
quote, may hold commas, and a doubled quote inside is one quote; a quote
elsewhere is an ordinary character), another one finds quotes that never
close. Line 1 of each file is its header; records bind fields to columns by
header name, case-insensitively, through a join on the file name.

Lines come from a table of lines or from CSV files read as text
(``read_line_files``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.functions.text import integer_or_null
from tablecheck.operators.joins import join_lookup

# The staff export's columns, in the order the export files should have them.
EXPECTED_HEADER = ("EMP_ID", "FIRST_NAME", "LAST_NAME", "ADDRESS", "CITY", "STATE", "COUNTRY")

# Tokens some exports write for a missing value.
NULL_TOKENS = ("NA", "null", "N/A")

def _literal(char: str) -> str:
    return char if char.isalnum() or char == '"' else "\\" + char


@dataclass(frozen=True)
class Dialect:
    """How a file writes its fields: the separator, the quote around fields that hold one, the
    character that escapes a quote inside them (by default the quote itself), and whether line 1
    names the columns.

    Repeats in the patterns are possessive (``*+``): they never give back what they took, so a line of
    any number of fields or quotes needs no stack. They end in ``\\z``, as ``$`` also stands before a last
    carriage return or line separator.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = '"'
    header: bool = True

    def __post_init__(self) -> None:
        if any(len(c) != 1 for c in (self.delimiter, self.quote, self.escape)) or self.delimiter in (self.quote, self.escape):
            raise ValueError("delimiter, quote and escape must be single characters, the delimiter unlike the others")

    @property
    def _inner(self) -> str:
        """What may stand between two quotes."""
        q, e = _literal(self.quote), _literal(self.escape)
        return f"[^{q}]*+(?:{q}{q}[^{q}]*+)*+" if q == e else f"[^{q}{e}]*+(?:{e}(?s:.)[^{q}{e}]*+)*+"

    @property
    def _field(self) -> str:
        # A quoted part, then any text up to the separator that does not start with a quote
        # (a quote right after a quote is an escaped quote, never the end of the field).
        q, d = _literal(self.quote), _literal(self.delimiter)
        return f"{q}{self._inner}{q}(?:[^{q}{d}][^{d}]*)?|[^{q}{d}][^{d}]*|"

    @property
    def field_pattern(self) -> str:
        """One field preceded by its separator (lines get a leading separator, so no match is empty)."""
        return f"{_literal(self.delimiter)}({self._field})"

    @property
    def unclosed_pattern(self) -> str:
        """Complete fields, then a field that opens a quote and never closes it."""
        q, e = _literal(self.quote), _literal(self.escape)
        return f"^(?:(?:{self._field}){_literal(self.delimiter)})*+{q}{self._inner}{'' if q == e else e + '?'}\\z"

    def split(self, text: Column) -> Column:
        """The raw fields of a line (quotes kept) as an array."""
        return F.regexp_extract_all(F.concat(F.lit(self.delimiter), text), F.lit(self.field_pattern), 1)

    def unquote(self, field: Column) -> Column:
        """A field's value: quotes removed and escaped quotes made plain; empty means null."""
        q, e = _literal(self.quote), _literal(self.escape)
        inner = F.regexp_extract(field, f"^{q}({self._inner}){q}", 1)
        rest = F.regexp_extract(field, f"(?s)^{q}{self._inner}{q}(.*)\\z", 1)
        plain = F.regexp_replace(inner, f"{e}({q}|{e})", "$1")
        value = F.when(field.startswith(self.quote), F.concat(plain, rest)).otherwise(field)
        return F.when(value != "", value)


FIELD_PATTERN = Dialect().field_pattern
UNCLOSED_PATTERN = Dialect().unclosed_pattern
# Files whose headers may be sent to every task (a path and a few numbers each).
BROADCAST_MAX_FILES = 100_000
# Export date inside a file name: YYYY/MM/DD.
_DATE_IN_NAME = r'(\d{4})/(\d{2})/(\d{2})'


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def export_date(file_name: Column) -> Column:
    """The YYYY/MM/DD date inside an export file's name."""
    return F.try_to_date(F.regexp_extract(file_name, _DATE_IN_NAME, 0), "yyyy/MM/dd")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core: an input read in
    fewer partitions (a few large row groups) is spread round-robin; inputs that are
    already split (any table of real size) are left as they are."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


@dataclass
class ParsedLines:
    """Parsed data lines: each has a ``record`` of text values, or a ``reason`` why it is malformed."""

    lines: DataFrame
    headers: DataFrame
    data_lines: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.lines.where("reason IS NULL").select("file_name", "line_no", "record.*")

    @property
    def malformed(self) -> DataFrame:
        return self.lines.where("reason IS NOT NULL").drop("record")

    def stored(self, path: str) -> ParsedLines:
        """The same lines from a new table at ``path``, for callers that read them more than once."""
        bad = F.col("reason").isNotNull()
        (self.lines.withColumns({"line": F.when(bad, F.col("line")), "record": F.when(~bad, F.col("record"))})
         .write.parquet(path))
        return replace(self, lines=self.lines.sparkSession.read.parquet(path))


def headers_of(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """One row per file: header text (CR dropped), its unquoted names, and their count."""
    first = lines.where(F.col("line_no") == 1).select("file_name", strip_cr(F.col("line")).alias("header"))
    names = F.transform(dialect.split(F.col("header")), lambda f: F.coalesce(dialect.unquote(f), F.lit("")))
    return first.select("file_name", "header", names.alias("names"),
                        F.size(names).cast("int").alias("expected_fields"))


def column_positions(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per file: expected_fields, and _pos0, _pos1, ..., where each wanted column stands in the header,
    from 1 (names compared upper-cased; 0 when the file lacks the column)."""
    upper = F.transform("names", lambda n: F.upper(n))
    return headers.select("file_name", "expected_fields", *[
        F.array_position(upper, F.lit(c.upper())).cast("int").alias(f"_pos{i}") for i, c in enumerate(columns)])


def parse_lines(lines: DataFrame, columns: Sequence[str] = EXPECTED_HEADER,
                null_tokens: Sequence[str] = (), **dialect) -> ParsedLines:
    """Parse a lines table into records bound by header name.

    ``records``: file_name, line_no and one text column per name in ``columns``
    (null when the file lacks it). A field whose whole unquoted text is one of
    ``null_tokens`` becomes null. Empty lines give nothing; lines with an unclosed
    quote or a field count other than the header's go to ``malformed``. ``dialect`` takes
    the options of ``Dialect``; without a header, fields are ``columns`` in their order.
    """
    form = Dialect(**dialect)
    headers = headers_of(lines, form)
    text = strip_cr(F.col("line"))
    data = spread(lines).where(F.col("line_no") > int(form.header)).where(text != "")
    split = data.select("file_name", "line_no", "line", text.rlike(form.unclosed_pattern).alias("_unclosed"),
                        form.split(text).alias("_fields")).withColumn("_found", F.size("_fields").cast("int"))
    if form.header:
        bound = join_lookup(split, column_positions(headers, columns), "file_name", max_rows=BROADCAST_MAX_FILES)
    else:
        bound = split.select("*", F.lit(len(columns)).alias("expected_fields"),
                             *[F.lit(i + 1).alias(f"_pos{i}") for i in range(len(columns))])
    values = []
    for i, c in enumerate(columns):
        value = form.unquote(F.get("_fields", F.col(f"_pos{i}") - 1))
        if null_tokens:
            value = F.when(~value.isin(list(null_tokens)), value)
        values.append(value.alias(c))
    reason = (F.when(F.col("_unclosed"), F.lit("unclosed_quote"))
              .when(F.col("_found") != F.col("expected_fields"), F.lit("field_count")))
    parsed = bound.select("file_name", "line_no", reason.alias("reason"), "expected_fields",
                          F.when(~F.col("_unclosed"), F.col("_found")).alias("found_fields"), "line",
                          F.struct(*values).alias("record"))
    return ParsedLines(parsed, headers, data.select("file_name", "line_no"))


def rejoin_spaced_fields(parsed: ParsedLines, columns: Sequence[str] = EXPECTED_HEADER, **dialect) -> DataFrame:
    """The malformed lines of ``parsed`` with a ``record`` where unquoted separators inside text are the only fault,
    and null where they aren't.

    Files have no space after a separator, so a field that starts with one belongs to the text before it.
    A line whose fields then match its header is whole again.
    """
    form = Dialect(**dialect)
    positions = column_positions(parsed.headers, columns).drop("expected_fields")
    malformed = join_lookup(parsed.malformed, positions, "file_name", max_rows=BROADCAST_MAX_FILES)
    split = malformed.withColumn("_fields", F.when((F.col("reason") == "field_count") & (F.col("found_fields") > F.col("expected_fields")),
                                                   form.split(strip_cr(F.col("line")))))
    # Where each whole field starts among the split ones, and where the last ends.
    starts = F.filter(F.transform("_fields", lambda f, i: F.when((i == 0) | ~f.startswith(" "), i + 1)), lambda i: i.isNotNull())
    placed = split.withColumn("_starts", F.concat(starts, F.array(F.size("_fields") + 1)))
    values = []
    for i, c in enumerate(columns):
        start, end = F.get("_starts", F.col(f"_pos{i}") - 1), F.get("_starts", F.col(f"_pos{i}"))
        parts = F.when(F.col(f"_pos{i}") > 0, F.slice("_fields", start, end - start))
        values.append(form.unquote(F.array_join(parts, form.delimiter)).alias(c))
    whole = F.size("_starts") == F.col("expected_fields") + 1
    return placed.select(*parsed.malformed.columns, F.when(whole, F.struct(*values)).alias("record"))


def typed_records(records: DataFrame, integer_columns: Sequence[str] = ("EMP_ID",)) -> DataFrame:
    """Cast the given text columns to BIGINT by name (invalid text becomes null)."""
    return records.withColumns({c: integer_or_null(F.col(c)) for c in integer_columns})


def number_lines(scanned: DataFrame) -> DataFrame:
    """Line numbers for text read from files.

    ``scanned`` has file_name, _path, _start (the split's byte offset) and line, in
    scan order. Each line takes its position inside its split, shifted by the
    line counts of the file's earlier splits, so no file has to be read by a
    single task.
    """
    tagged = scanned.withColumn("_id", F.monotonically_increasing_id())
    splits = tagged.groupBy("_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, ["_path", "_start"])
            .select("file_name",
                    (F.col("_offset") + F.col("_id") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
                    "line"))


def scan_columns(raw: DataFrame) -> DataFrame:
    """file_name (the ``file_name`` partition value, or the file's path), _path, _start and
    line from a text scan."""
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_path")
    return raw.select(name.alias("file_name"), F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_start"), F.col("value").alias("line"))


def read_line_files(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV files as lines: file_name, line_no (1-based within the file) and line. Only a line
    feed ends a line; a carriage return may stand inside a field,
    and one before the line feed is dropped."""
    raw = spark.read.option("encoding", encoding).option("lineSep", "\n").text(folder)
    line = F.col("line")
    if encoding.upper() != "UTF-8":
        # The reader finds line ends in this encoding but keeps the bytes between them.
        line = F.decode(line.cast("binary"), encoding)
    return number_lines(scan_columns(raw)).withColumn("line", strip_cr(line))
