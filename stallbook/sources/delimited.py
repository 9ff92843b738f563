"""Parse delimited files whose headers vary from file to file.

Spark's CSV reader applies one schema to all files by position, but nearly every export has a different
set and order of columns. Here each file is a row with a `content` column that is parsed with built-in
functions, so a single query plan handles any number of layouts:

    files --blocks()--> blocks of complete records, repartitioned --records()--> one row per record

Supported dialect: an optional byte order mark; LF or CRLF line endings; empty lines are skipped; double-quoted
cells may contain delimiters, line breaks and doubled quotes; any other quote or backslash is literal text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from stallbook.functions.once import bind, with_columns_no_pushdown
from stallbook.functions.text import BYTE_ORDER_MARK, folded

BLOCK_RECORDS = 2_000
# Files up to this size are kept as a single block, which saves a pass over their content.
SMALL_FILE_BYTES = 256 * 1024

# "¦" is the delimiter placeholder. Possessive quantifiers keep matching linear and avoid stack overflows.
_PLAIN_TEXT_PATTERN = r'[^"\r\n]+'
_QUOTED_CELL_PATTERN = r'(?<![^¦\n])(?:"[^"]*")++'
_BARE_QUOTE_OR_CR_PATTERN = r'"|\r(?!\n)'
_RECORD_PATTERN = (
    f"(?:{_PLAIN_TEXT_PATTERN}|{_QUOTED_CELL_PATTERN}|{_BARE_QUOTE_OR_CR_PATTERN})++"
)
_CELL_PATTERN = r'((?:"[^"]*")*+[^¦]*)¦'
_LINE_ENDINGS_PATTERN = r"(?:\r?\n)*+"


@dataclass(frozen=True)
class Dialect:
    """A delimited-text dialect: candidate delimiters in priority order, and cell values to treat as null."""

    delimiters: Sequence[str] = (",",)
    missing: Sequence[str] = ("",)

    def with_headers(self, files: DataFrame) -> DataFrame:
        """Add each file's `delimiter` and raw `headers`, and strip the byte order mark from `content`."""
        content = col("content")
        without_bom = when(
            content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))
        ).otherwise(content)
        with_header_df = (
            files.withColumn("content", without_bom)
            .withColumn("delimiter", self._delimiter)
            .withColumn("header", regexp_substr(content, self._record_pattern))
        )
        return with_columns_no_pushdown(
            with_header_df, {"headers": self._header_cells}
        ).drop("header")

    def blocks(self, files: DataFrame, file_key: str) -> DataFrame:
        """Apply `with_headers` and split `content` into blocks of complete records (`block_no`, `block`).

        Blocks are repartitioned so that large files are parsed in parallel and downstream parallelism is
        not limited by the number of input splits.
        """
        block_pattern = self._pattern(
            rf"(?:{_LINE_ENDINGS_PATTERN}{_RECORD_PATTERN}){{1,{BLOCK_RECORDS}}}+|[\r\n]+"
        )
        block_array = when(
            exceeds_block_size("content"),
            regexp_extract_all("content", block_pattern, 0),
        ).otherwise(array("content"))
        blocks_df = self.with_headers(files).select(
            "*", posexplode(block_array).alias("block_no", "block")
        )
        return blocks_df.drop("content").repartition(file_key, "block_no")

    def records(self, blocks: DataFrame) -> DataFrame:
        """Explode blocks into one row per record, passing through their other columns.

        Adds a 1-based `row_no` and a `cells` array in which missing values are null.
        """
        # The header occupies position 0 of the first block.
        first_row_no = greatest(col("block_no").cast("bigint") * BLOCK_RECORDS, lit(1))
        return (
            blocks.select("*", posexplode(self._block_values).alias("place", "cells"))
            .withColumn("row_no", first_row_no + col("place"))
            .drop("delimiter", "block_no", "block", "place")
        )

    @cached_property
    def block_records(self) -> Column:
        """The records in a row of `blocks`, excluding the header, each as an array of raw cell values."""
        lines = regexp_extract_all("block", self._record_pattern, 0)
        return transform(
            F.filter(lines, lambda line, index: col("block_no") + index > 0),
            self._cells,
        )

    @cached_property
    def _block_values(self) -> Column:
        def nullify_missing(cells: Column) -> Column:
            return transform(cells, lambda cell: when(~cell.isin(*self.missing), cell))

        return transform(self.block_records, nullify_missing)

    @cached_property
    def _header_cells(self) -> Column:
        return coalesce(self._cells(col("header")), array().cast("array<string>"))

    @cached_property
    def _record_pattern(self) -> Column:
        return self._pattern(_RECORD_PATTERN)

    @cached_property
    def _delimiter(self) -> Column:
        """The most frequent delimiter in the header line."""
        if len(self.delimiters) == 1:
            return lit(self.delimiters[0])
        header_line = regexp_extract(
            "content", rf"\A{_LINE_ENDINGS_PATTERN}([^\n]*)", 1
        )
        candidates = [
            struct(
                octet_length(replace(header_line, lit(delimiter))).alias("other_bytes"),
                lit(preference).alias("preference"),
                lit(delimiter).alias("delimiter"),
            )
            for preference, delimiter in enumerate(self.delimiters)
        ]
        return least(*candidates)["delimiter"]

    def _cells(self, line: Column) -> Column:
        quote_aware_split = regexp_extract_all(
            concat(line, "delimiter"), self._pattern(_CELL_PATTERN), 1
        )
        simple_split = split(line, col("delimiter"))
        return when(
            line.contains('"'), transform(quote_aware_split, _unquote_cell)
        ).otherwise(simple_split)

    def _pattern(self, template: str) -> Column:
        *other_seps, last_sep = self.delimiters
        branches = [
            when(col("delimiter") == sep, template.replace("¦", sep))
            for sep in other_seps
        ]
        return coalesce(*branches, lit(template.replace("¦", last_sep)))


def header_positions(headers: Column | str, aliases: Sequence[Sequence[str]]) -> Column:
    """Resolve each list of aliases to a 1-based column position, or null if no alias matches.

    Headers are trimmed and matched case-insensitively. The first alias present in the file takes precedence.
    Duplicate headers resolve to the last occurrence.
    """
    alias_groups = lit([[name.lower() for name in names] for names in aliases])

    def resolve_positions(reversed_headers: Column) -> Column:
        def find_position(names: Column) -> Column:
            matched_alias = get(
                F.filter(names, lambda name: array_contains(reversed_headers, name)), 0
            )
            return (
                size(reversed_headers)
                + 1
                - array_position(reversed_headers, matched_alias)
            ).cast("int")

        return transform(alias_groups, find_position)

    return bind(reverse(transform(headers, folded)), resolve_positions)


def exceeds_block_size(text: Column | str) -> Column:
    """Return whether `text` is large enough to be split into multiple blocks."""
    return octet_length(text) > SMALL_FILE_BYTES


def _unquote_cell(cell: Column) -> Column:
    unquoted = substr(cell, lit(2), length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(cell)
