"""Tests for reading single-header CSVs as strings via the csv and binaryFile readers. All files are synthetic."""

import csv
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from stallbook.sources.csv_files import read_csv_as_strings
from stallbook.sync.items import read_csv_items
from tests.support import explain_plan, values


def read_in_file_order(spark, path) -> list[tuple]:
    return [
        tuple(row)
        for row in read_csv_as_strings(spark, str(path), "place")
        .orderBy("place")
        .drop("place")
        .collect()
    ]


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("alphabet", "reader"), [('a ,"\\\0#\té', "csv"), ('a ,"\\\n', "binaryFile")]
)
def test_arbitrary_cells_round_trip_in_order(
    spark, tmp_path, tiny_splits, alphabet, reader, line_end
):
    cells = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    records = [(None, None), *zip(cells, cells)]
    with (tmp_path / "items.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [(), ("A,.`b", " Title "), (), *records]
        )

    df = read_csv_as_strings(spark, str(tmp_path), "place")
    assert df.columns == ["a,.`b", "title", "place"]
    assert f"FileScan {reader}" in explain_plan(df)
    assert read_in_file_order(spark, tmp_path) == records


def test_large_file_is_split_and_rows_are_numbered_across_partitions(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "items.csv").write_text(
        "sku,title\n" + "".join(f",{row_no}\n" for row_no in range(1, 3001))
    )
    assert (
        read_csv_as_strings(spark, str(tmp_path), "place")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 5
    )
    assert values(read_csv_items(spark, str(tmp_path)), "ordinal", "id", "title") == [
        (row_no, str(row_no), str(row_no)) for row_no in range(1, 3001)
    ]


@pytest.mark.parametrize(
    ("parts", "records"),
    [
        (["a,b\n1\n2,3,4\n", "A,B\n5,6\n"], [("1", None), ("2", "3"), ("5", "6")]),
        (["title,Title\nfirst,last\n"], [("last",)]),
        (["a\n \n"], [(" ",)]),
        (["a,b\n"], []),
        (["\n"], []),
        ([""], []),
    ],
    ids=[
        "ragged parts",
        "equal headers",
        "only white space",
        "only a header",
        "only a line end",
        "empty",
    ],
)
def test_handles_edge_case_files(spark, tmp_path, parts, records):
    for part_index, content in enumerate(parts):
        (tmp_path / f"part-{part_index}.csv").write_text(content)
    assert read_in_file_order(spark, tmp_path) == records
    assert read_csv_items(spark, str(tmp_path)).count() == len(records)


def test_rejects_part_file_with_different_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n4,3\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_in_file_order(spark, tmp_path)


@pytest.mark.parametrize("last_title", ["c", '"c\nd"'])
def test_bare_carriage_return_is_never_a_line_terminator(spark, tmp_path, last_title):
    (tmp_path / "items.csv").write_text(
        f"id,title\n1,a\rb\n2,{last_title}\n", newline=""
    )
    assert read_in_file_order(spark, tmp_path) == [
        ("1", "a\rb"),
        ("2", last_title.strip('"')),
    ]
