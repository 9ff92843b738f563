"""Read and write CSV files with a common header, preserving text exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import StructType

from stallbook.functions.once import with_columns_no_pushdown
from stallbook.functions.text import WHITE_SPACE, blank_to_null, matches
from stallbook.schemas import TEXT, record
from stallbook.sources.delimited import Dialect, header_positions
from stallbook.sources.frames import column_named
from stallbook.sources.landing import read_visible_files
from stallbook.sources.overlooked import require_no_hidden_files

# Files with quoted line breaks are not splittable, so cap their size at what a single task can handle.
ROWS_PER_FILE = 50_000
BYTES_PER_FILE = 256 * 1024 * 1024
# Per-cell allowance for a formatted number or a string's enclosing quotes, plus the delimiter.
_CELL_BYTES = 32

# By default Spark treats backslash and NUL as escape characters and trims cells.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without an explicit line separator, Spark normalizes line breaks inside cells.
_LINE_END = "\n"

# Matches a line holding one complete, correctly quoted record. Excludes whitespace-only lines, which Spark would
# skip, and bare carriage returns, which it would treat as line endings.
_WELL_FORMED_CELL_PATTERN = r'(?:"[^"\r]*")++|[^",\r]*+'
_WELL_FORMED_LINE_PATTERN = rf"(?![\x00-\x20]++\z)(?:{_WELL_FORMED_CELL_PATTERN})(?:,(?:{_WELL_FORMED_CELL_PATTERN}))*+"

_COMMA_DIALECT = Dialect()


def estimate_max_rows_per_file(rows: DataFrame) -> int:
    """Estimate a row limit that keeps files within `BYTES_PER_FILE`, assuming every row is as large as the largest."""
    row_text = concat_ws(
        "", *[column_named(name) for name, dtype in rows.dtypes if dtype == "string"]
    )
    (max_text_bytes,) = rows.agg(
        zeroifnull(F.max(octet_length(replace(row_text, lit('"'), lit('""')))))
    ).first()
    return max(
        1,
        min(
            ROWS_PER_FILE,
            BYTES_PER_FILE // (max_text_bytes + _CELL_BYTES * len(rows.columns)),
        ),
    )


def write_csv(rows: DataFrame, folder: str, max_rows: int | None = None) -> None:
    """Write UTF-8 CSV files with headers to a new directory. Nulls and empty strings both become empty cells."""
    max_rows = max_rows or estimate_max_rows_per_file(rows)
    rows.write.options(
        **_LOSSLESS_CSV_OPTIONS,
        lineSep=_LINE_END,
        emptyValue="",
        maxRecordsPerFile=max_rows,
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on a header mismatch or malformed record."""
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS,
        lineSep=_LINE_END,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(folder, schema)


def read_csv_as_strings(spark: SparkSession, path: str, order: str) -> DataFrame:
    """Read a CSV file or a directory of part files as string columns named by the trimmed, lowercased headers.

    `order` names an added sort key column that orders records by file name, then by position in the file. If
    every line is a well-formed record, Spark's native reader splits files of any size. Otherwise (for example,
    with quoted line breaks), each file is first split into blocks of complete records and is limited to 2 GB.
    In both cases, only LF and CRLF end a line. Raises ValueError if a part file's name hides it from Spark.
    """
    require_no_hidden_files(spark, path)
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = lines_df.select(
        regexp_replace("value", r"\r\z", "").alias("content")
    ).filter(col("content") != "")
    if lines_df.filter(~matches("content", _WELL_FORMED_LINE_PATTERN)).isEmpty():
        headers = _read_first_headers(lines_df)
        if (
            headers
            and all(headers)
            and len(set(map(_normalize_header, headers))) == len(headers)
        ):
            return _read_by_lines(spark, path, headers, order)
    return _read_by_blocks(spark, path, order)


def _read_by_lines(
    spark: SparkSession, path: str, headers: list[str], order: str
) -> DataFrame:
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, enforceSchema=False, recursiveFileLookup=True
    )
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    columns = [
        blank_to_null(column_named(header)).alias(_normalize_header(header))
        for header in headers
    ]
    return reader.csv(path, record(**dict.fromkeys(headers, TEXT))).select(
        *columns, sort_key.alias(order)
    )


def _read_by_blocks(spark: SparkSession, path: str, order: str) -> DataFrame:
    files_df = read_visible_files(spark, path).select(
        "path", col("content").cast("string").alias("content")
    )
    column_names = list(
        dict.fromkeys(map(_normalize_header, _read_first_headers(files_df)))
    )
    positions = (
        header_positions("headers", [[name] for name in column_names])
        if column_names
        else lit(None)
    )
    blocks_df = with_columns_no_pushdown(
        _COMMA_DIALECT.blocks(files_df, "path"), {"positions": positions}
    )
    columns = [
        try_element_at("cells", col("positions")[index]).alias(name)
        for index, name in enumerate(column_names)
    ]
    return _COMMA_DIALECT.records(blocks_df).select(
        *columns, struct("path", "row_no").alias(order)
    )


def _read_first_headers(content_df: DataFrame) -> list[str]:
    first_row = (
        _COMMA_DIALECT.with_headers(content_df)
        .select("headers")
        .filter(size("headers") > 0)
        .first()
    )
    return first_row["headers"] if first_row else []


def _normalize_header(header: str) -> str:
    return header.strip(WHITE_SPACE).lower()
