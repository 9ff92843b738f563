"""Tests for the CSV parser against Python's csv module, using synthetic files."""

import csv
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from stallbook.sources.delimited import BLOCK_RECORDS, Dialect, header_positions
from stallbook.sync.remote import parse_numbered_items
from tests.support import reports, make_uploads_df, values

NO_NULLS_DIALECT = Dialect(missing=())

CELLS = st.text(alphabet='a ,";\t\r\n\\é✨\0¦', max_size=5)
FILES = st.lists(st.lists(CELLS, max_size=4), max_size=9)


def read(spark, *contents, dialect=NO_NULLS_DIALECT):
    return dialect.records(dialect.blocks(make_uploads_df(spark, *contents), "file_id"))


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    files=st.lists(FILES, min_size=15, max_size=15),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, as_if_large, files, quoting):
    contents, expected = [], []
    for file_id, rows in enumerate(files, 1):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(rows)
        contents.append(buffer.getvalue())
        header, *records = [tuple(row) for row in rows if row] or [()]
        expected += [
            (file_id, row_no, header, cells) for row_no, cells in enumerate(records, 1)
        ]
    assert (
        values(read(spark, *contents), "file_id", "row_no", "headers", "cells")
        == expected
    )


def test_embedded_or_unclosed_quote_is_parsed_literally(spark):
    records_df = read(spark, 'a,b\n12" ruler,x\n3" nail,"open\nlast,y')
    assert values(records_df, "row_no", "cells") == [
        (1, ('12" ruler', "x")),
        (2, ('3" nail', '"open')),
        (3, ("last", "y")),
    ]


def test_parses_large_cell_with_quotes_and_line_breaks(spark):
    cell = '"x,\r\n' * 200_000
    escaped_cell = cell.replace('"', '""')
    assert values(read(spark, f'a,b\n"{escaped_cell}",1\n'), "cells") == [(cell, "1")]


def test_large_file_is_split_across_partitions(spark, as_if_large):
    records_df = read(spark, "n\n" + "\n".join(map(str, range(1, 61))))
    assert records_df.select(spark_partition_id()).distinct().count() > 1
    assert values(records_df, "row_no", "cells") == [
        (row_no, (str(row_no),)) for row_no in range(1, 61)
    ]


def test_report_rows_are_numbered_across_blocks_skipping_empty_rows(spark):
    lines = [f"{i};{'x' * 90}" if i % 3 else ";" for i in range(3 * BLOCK_RECORDS)]
    items_df = parse_numbered_items(reports(spark, "\n".join(["SKU;Title", *lines])))
    expected_skus = [str(i) for i in range(3 * BLOCK_RECORDS) if i % 3]
    assert values(items_df, "row_no", "sku") == list(enumerate(expected_skus, 1))


@pytest.mark.parametrize(
    ("content", "delimiter"),
    [("a;b;c,d\n1,2,3,4", ";"), ("\r\na\tb;c", "\t"), ("a;b,c", ","), ("a", ",")],
)
def test_detects_most_frequent_delimiter_in_header(spark, content, delimiter):
    assert values(
        Dialect((",", "\t", ";")).with_headers(make_uploads_df(spark, content)),
        "delimiter",
    ) == [delimiter]


def test_header_positions_use_last_match_of_highest_priority_alias(spark):
    files_df = NO_NULLS_DIALECT.with_headers(
        make_uploads_df(spark, "Price, current PRICE ,Title,title,Other")
    )
    aliases = [("Current price", "Price"), ("Title",), ("SKU",)]
    assert values(
        files_df.select(header_positions("headers", aliases).alias("found")), "found"
    ) == [(2, 4, None)]
