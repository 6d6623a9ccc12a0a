"""Landed delimited exports: dialect detection, header names, parsing, quarantine.

Each landed file is one row of a table (path, modified_at, kind, content).
Files come in several dialects: UTF-8, UTF-8 with BOM or Latin-1; comma,
semicolon or tab; LF or CRLF; CSV quoting with doubled quotes. Spark's CSV
reader fixes one dialect per read, so the dialect is detected per file with
binary and string functions, and lines are split and parsed with array
functions: the whole parse stays inside the JVM, no Python per row.

A line whose field count differs from its header's is not parsed into the
landed table; it goes to a quarantine table with the reason, so one bad
line never fails a load.

Files that still lie in a folder are read by lines instead, in parts: see ``placed_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BOM_HEX = "EFBBBF"
DELIMITERS: tuple[str, ...] = (",", ";", "\t")

# Columns of the two student-admin extracts after header normalisation.
ADMIN_COLUMNS: tuple[str, ...] = (
    "personnummer", "folkbokf_ringskommun", "kull", "skolform", "skola", "klass",
    "f_rskola", "avdelning", "postort", "intern_extern",
)
# Columns of the old flat student export.
LEGACY_STUDENT_COLUMNS: tuple[str, ...] = (
    "id", "socialnumber", "orgid", "startdate", "enddate", "sex", "schooltype", "schoolname",
    "year", "class", "leisureschool", "city", "pocode", "active",
)
ADMIN_KINDS: tuple[str, ...] = ("students", "children")
LEGACY_KIND = "legacy"
ALL_KINDS: tuple[str, ...] = ("students", "children", "legacy")


def normalize_column_name(c: Column) -> Column:
    """Header text to column name: lower case, anything outside a-z and 0-9 becomes '_'."""
    return F.regexp_replace(F.lower(c), "[^a-z0-9]", "_")


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _split_outside_quotes(line: Column, delimiter: Column) -> Column:
    """Split a CSV line on the delimiter, ignoring delimiters inside quoted fields.

    A quote opens a quoted field only as its first character; elsewhere it is text. The
    pattern never goes back over what it has matched, so the time is linear.
    """
    def split_on(d: str) -> Column:
        plain = F.split(line, d, -1)
        field = f'"[^"]*+(?:""[^"]*+)*+"[^{d}]*+|[^{d}]*+'
        quoted = F.regexp_extract_all(F.concat(line, F.lit(d)), F.lit(f"({field}){d}"), F.lit(1))
        return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)

    return (
        F.when(delimiter == ",", split_on(","))
        .when(delimiter == ";", split_on(";"))
        .otherwise(split_on("\t"))
    )


def _unquote(field: Column) -> Column:
    return F.when(
        (F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
        F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_fields(line: Column, delimiter: Column) -> Column:
    """Fields of one CSV line: quote-aware split, then quotes removed and doubled quotes undone."""
    return F.transform(_split_outside_quotes(line, delimiter), _unquote)


def _delimiter(header_line: Column) -> Column:
    """The delimiter that occurs most in the header line."""
    n_comma, n_semi, n_tab = (_count_char(header_line, d) for d in DELIMITERS)
    return (
        F.when((n_semi > n_comma) & (n_semi >= n_tab), F.lit(";"))
        .when((n_tab > n_comma) & (n_tab > n_semi), F.lit("\t"))
        .otherwise(F.lit(","))
    )


def _has_collision(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def decode_files(files: DataFrame, legacy_tab: bool = True) -> DataFrame:
    """One row per landed file with its dialect, decoded text and header.

    Columns: source_path, kind, file_modified_at, bytes, encoding, delimiter,
    line_ending, lines (array, line endings removed), header (raw names),
    column_names (normalised), collision (bool).
    """
    content = F.col("content")
    has_bom = F.hex(F.substring(content, 1, 3)) == BOM_HEX
    valid = F.coalesce(F.expr("is_valid_utf8(cast(content as string))"), F.lit(False))
    text = (
        F.when(valid & has_bom, F.decode(F.substring(content, 4, 2147483647), "UTF-8"))
        .when(valid, F.decode(content, "UTF-8"))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )
    encoding = F.when(has_bom, F.lit("UTF-8-BOM")).when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))
    decoded = files.select(
        F.col("path").alias("source_path"),
        F.col("kind"),
        F.col("modified_at").alias("file_modified_at"),
        F.length(content).cast("long").alias("bytes"),
        encoding.alias("encoding"),
        F.split(text, "\n", -1).alias("_raw_lines"),
    )
    first = F.element_at(F.col("_raw_lines"), 1)
    header_line = F.regexp_replace(first, "\r$", "")
    detected = _delimiter(header_line)
    delimiter = F.when(F.col("kind") == LEGACY_KIND, F.lit("\t")).otherwise(detected) if legacy_tab else detected
    with_dialect = decoded.select(
        "*",
        detected.alias("delimiter"),
        F.when(first.endswith("\r"), F.lit("CRLF")).otherwise(F.lit("LF")).alias("line_ending"),
        delimiter.alias("_parse_delimiter"),
        F.transform(F.col("_raw_lines"), lambda x: F.regexp_replace(x, "\r$", "")).alias("lines"),
    ).drop("_raw_lines")
    header = split_fields(F.element_at(F.col("lines"), 1), F.col("_parse_delimiter"))
    names = F.transform(header, normalize_column_name)
    return with_dialect.select(
        "*",
        header.alias("header"),
        names.alias("column_names"),
        _has_collision(names).alias("collision"),
    )


def profile_dialects(files: DataFrame) -> DataFrame:
    """Per landed file: encoding, delimiter, line ending, header width, data lines, bytes."""
    d = decode_files(files, legacy_tab=False)
    body = F.slice(F.col("lines"), 2, F.greatest(F.size("lines") - 1, F.lit(1)))
    data_lines = F.when(F.size("lines") > 1, F.size(F.filter(body, lambda x: x != ""))).otherwise(F.lit(0))
    return d.select(
        "source_path",
        "kind",
        "encoding",
        "delimiter",
        "line_ending",
        F.size("header").alias("header_columns"),
        data_lines.cast("long").alias("data_lines"),
        "bytes",
    )


def header_names(files: DataFrame) -> DataFrame:
    """Per header field of every landed file: position, raw name, column name, collision."""
    d = decode_files(files, legacy_tab=False)
    fields = d.select(
        "source_path",
        "column_names",
        F.posexplode(F.arrays_zip(F.col("header").alias("raw"), F.col("column_names").alias("name"))),
    )
    same_name = F.size(F.filter(F.col("column_names"), lambda x: x == F.col("col.name")))
    return fields.select(
        "source_path",
        F.col("pos").cast("int").alias("position"),
        F.col("col.raw").alias("raw_name"),
        F.col("col.name").alias("column_name"),
        F.when(same_name > 1, 1).otherwise(0).alias("collision"),
    )


def data_lines(files: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """One row per non-empty data line with its fields and the file's header.

    Lines are exploded from each file and then hash-partitioned by
    (file, line) so that parsing a very large file is spread over tasks.
    """
    if kinds is not None:
        files = files.where(F.col("kind").isin(list(kinds)))
    d = decode_files(files)
    lines = d.select(
        "source_path", "kind", "file_modified_at", "column_names", "collision", "_parse_delimiter",
        F.posexplode("lines").alias("_pos", "raw_line"),
    ).where((F.col("_pos") > 0) & (F.col("raw_line") != ""))
    lines = lines.withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos")
    return _with_fields(lines.repartition("source_path", "line_no"))


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = split_fields(F.col("raw_line"), F.col("_parse_delimiter"))
    return lines.select(
        "*",
        fields.alias("fields"),
        F.size(fields).cast("int").alias("field_count"),
        F.size("column_names").cast("int").alias("expected_count"),
    ).drop("_parse_delimiter")


def placed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder's files as bytes, with the part of the file they are in and their place in it.

    Spark cuts large files into parts that are read by several tasks. Store the result before numbering
    its lines: another read may cut the files elsewhere.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("line"))


def lines_of_parts(lines: DataFrame, kind: str) -> DataFrame:
    """The same as :func:`data_lines`, from the stored :func:`placed_lines` of files of one kind.

    No file is held whole anywhere. Only counts are gathered per part, and per file the header line. A
    byte order mark is dropped whatever the encoding.
    """
    valid = F.coalesce(F.expr("is_valid_utf8(cast(line as string))"), F.lit(False))
    parts = lines.groupBy("source_path", "part").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.min(valid).alias("valid"))
    by_file = Window.partitionBy("source_path")
    parts = parts.select(
        "source_path", "part", "first", F.min("valid").over(by_file).alias("_valid"),
        F.coalesce(F.sum("n").over(by_file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    text = F.regexp_replace(F.when(F.col("_valid"), F.decode("line", "UTF-8")).otherwise(F.decode("line", "ISO-8859-1")), "\r$", "")
    numbered = lines.join(parts, ["source_path", "part"]).select(
        "source_path", "file_modified_at", (F.col("_before") + F.col("place") - F.col("first") + 1).cast("int").alias("line_no"),
        text.alias("raw_line"))
    delimiter = F.lit("\t") if kind == LEGACY_KIND else _delimiter(F.col("raw_line"))
    names = F.transform(split_fields(F.col("raw_line"), F.col("_parse_delimiter")), normalize_column_name)
    headers = numbered.where("line_no = 1").select("source_path", "raw_line", delimiter.alias("_parse_delimiter")).select(
        "source_path", "_parse_delimiter", names.alias("column_names")).withColumn("collision", _has_collision(F.col("column_names")))
    found = numbered.where((F.col("line_no") > 1) & (F.col("raw_line") != "")).join(headers, "source_path")
    return _with_fields(found.select(
        "source_path", F.lit(kind).alias("kind"), "file_modified_at", "column_names", "collision", "_parse_delimiter", "raw_line", "line_no"))


def _field(name: str) -> Column:
    pos = F.array_position(F.col("column_names"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def parse_rows(files: DataFrame, kinds: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Well-formed data lines of the given kinds as string columns named by the header.

    Fails the query when a file's header gives two fields the same column name.
    """
    return rows_of_lines(data_lines(files, kinds), columns)


def rows_of_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The well-formed ones of ``data_lines`` rows as string columns named by the header."""
    # The check is part of the filter, so it holds whichever columns a reader selects.
    unique_names = F.when(
        F.col("collision"), F.raise_error(F.concat(F.lit("header name collision in "), F.col("source_path"))).cast("boolean")
    ).otherwise(F.lit(True))
    return lines.where(unique_names & (F.col("field_count") == F.col("expected_count"))).select(
        F.col("kind"),
        F.col("source_path"),
        F.col("line_no"),
        *[_field(c).alias(c) for c in columns],
        F.col("file_modified_at"),
    )


def admin_extract_rows(files: DataFrame) -> DataFrame:
    """Rows of both admin extracts (students and children) in one shape."""
    return parse_rows(files, ADMIN_KINDS, ADMIN_COLUMNS)


def legacy_student_rows(files: DataFrame) -> DataFrame:
    """Rows of the old tab-separated student export."""
    return parse_rows(files, (LEGACY_KIND,), LEGACY_STUDENT_COLUMNS).drop("kind")


def bad_rows(files: DataFrame) -> DataFrame:
    """Every non-empty data line whose field count differs from its header's."""
    return bad_lines(data_lines(files))


def bad_lines(lines: DataFrame) -> DataFrame:
    """The malformed ones of ``data_lines`` rows with the reason."""
    return lines.where(F.col("field_count") != F.col("expected_count")).select(
        "source_path",
        "kind",
        "line_no",
        "raw_line",
        "field_count",
        "expected_count",
        F.when(F.col("field_count") < F.col("expected_count"), F.lit("too few fields"))
        .otherwise(F.lit("too many fields")).alias("reason"),
    )


def load_audit(files: DataFrame) -> DataFrame:
    """Per landed kind: files, bytes, well-formed rows, quarantined rows and the latest file time.

    All three kinds appear, with zeros and a NULL time when a kind has no
    files. Line counts come from one parse of the files, grouped by kind.
    """
    spark = files.sparkSession
    kinds = spark.createDataFrame([(k,) for k in ALL_KINDS], "kind string")
    per_file = files.groupBy("kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.length("content")).alias("bytes"),
        F.max("modified_at").alias("latest_file_time"),
    )
    good = F.col("field_count") == F.col("expected_count")
    per_line = data_lines(files).groupBy("kind").agg(
        F.count(F.when(good, 1)).alias("rows"), F.count(F.when(~good, 1)).alias("quarantined")
    )
    joined = kinds.join(per_file, "kind", "left").join(per_line, "kind", "left")
    return joined.select(
        "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("files", "bytes", "rows", "quarantined")],
        F.col("latest_file_time").cast("timestamp").alias("latest_file_time"),
    )
