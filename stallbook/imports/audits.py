"""Import audit reports: per-file outcomes, ignored records and data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from stallbook.functions.money import money_sum
from stallbook.functions.numbers import is_number, loose_number
from stallbook.functions.times import export_date
from stallbook.imports import layout
from stallbook.imports.job import ImportPlan, ImportResult, plan_import
from stallbook.imports.layout import EXPORT_CSV, EXPORT_HEADERS
from stallbook.imports.ledger import with_file_hash
from stallbook.imports.rows import (
    AMOUNT_COLUMNS,
    AS_MARKETPLACE,
    COUNT_COLUMNS,
    DATE_COLUMNS,
    FILE_ORDER,
    ReadOptions,
    field_cell,
    parse_mapped_records,
    parse_typed_records,
)
from stallbook.operators.keyed import first_per_key
from stallbook.operators.skew import salted_join
from stallbook.schemas import BUSINESS_KEY, IMPORT_LEDGER
from stallbook.session import checkpointed
from stallbook.sources.store import Snapshot

CONFLICT_FIELDS = ("list_price", "quantity", "sold_price", "status", "title")


def dry_run(
    uploads: DataFrame, read_options: ReadOptions = AS_MARKETPLACE
) -> DataFrame:
    """Count total, importable and rejected records per file without reading or writing any table."""
    is_mapped = col("mapped")
    is_rejected = col("rejected")
    counts = (
        parse_typed_records(uploads, read_options)
        .groupBy("file_id")
        .agg(
            count("*").alias("records"),
            count_if(is_mapped & ~is_rejected).alias("would_import"),
            count_if(is_mapped & is_rejected).alias("rejected"),
        )
    )
    return _with_counts(uploads.select("file_id", "file_name"), counts)


def count_import_outcomes(uploads: DataFrame, result: ImportResult) -> DataFrame:
    """Count a completed import's records by outcome for each file, and flag files added to the ledger."""
    files = with_file_hash(uploads).select("file_id", "file_hash")
    ledger_counts = _count_per_file(result.plan.ledger_entries, "entries")
    inserted_counts = _count_per_file(result.inserted.rows, "inserted")
    return _with_counts(
        files, _count_attempts(result.plan), inserted_counts, ledger_counts
    ).select(
        "file_id",
        "file_hash",
        "attempted",
        "rejected",
        "inserted",
        (col("attempted") - col("rejected") - col("inserted")).alias("ignored"),
        (col("entries") > 0).alias("ledger_added"),
    )


def build_file_report(snapshot: Snapshot, uploads: DataFrame) -> DataFrame:
    """Report whether each file would be imported or skipped (known, copy, unmapped), with record counts."""
    plan = plan_import(snapshot, uploads)
    matched_records = salted_join(
        plan.keyed().select("file_id", "row_no", *BUSINESS_KEY),
        plan.stored_keys(),
        BUSINESS_KEY,
    )
    file_counts = _with_counts(
        _classify_files(uploads, snapshot.read(IMPORT_LEDGER)),
        _count_attempts(plan),
        _count_per_file(plan.insertions(), "inserted"),
        _count_per_file(matched_records, "ignored_stored"),
    )
    duplicate_count = (
        col("attempted") - col("rejected") - col("inserted") - col("ignored_stored")
    )
    return file_counts.withColumn("ignored_repeat", duplicate_count)


def _classify_files(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    routed_uploads = EXPORT_CSV.with_headers(with_file_hash(uploads)).withColumn(
        "route", layout.route()
    )
    files = checkpointed(routed_uploads.select(*FILE_ORDER, "file_hash", "route"))
    hash_lookup = (
        files.groupBy("file_hash")
        .agg(min_by("file_id", struct(*FILE_ORDER)).alias("first_id"))
        .join(
            ledger.select("file_hash", lit(True).alias("known")).distinct(),
            "file_hash",
            "left",
        )
    )
    outcome = (
        when(col("known"), "known")
        .when(col("first_id") != col("file_id"), "copy")
        .when(col("route") == "unmapped", "unmapped")
        .otherwise("imported")
    )
    return salted_join(files, hash_lookup, ["file_hash"]).select(
        "file_id",
        outcome.alias("outcome"),
        when(outcome == "copy", col("first_id")).alias("copy_of"),
    )


def _count_attempts(plan: ImportPlan) -> DataFrame:
    aggregations = count("*").alias("attempted"), count_if("rejected").alias("rejected")
    return plan.records.groupBy("file_id").agg(*aggregations)


def _count_per_file(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("file_id").agg(count("*").alias(count_col))


def _with_counts(files: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    joined = files
    for count_df in count_dfs:
        joined = joined.join(count_df, "file_id", "left")
    return joined.fillna(
        0, [name for name in joined.columns if name not in files.columns]
    )


def find_conflicts(plan: ImportPlan) -> DataFrame:
    """Find records ignored because their key exists, but whose values differ from the first listing with that key."""
    existing = first_per_key(
        plan.stored.select("id", *BUSINESS_KEY, *CONFLICT_FIELDS), BUSINESS_KEY, ["id"]
    )
    joined = salted_join(
        plan.keyed().select("file_id", "row_no", *BUSINESS_KEY, *CONFLICT_FIELDS),
        existing.select(*BUSINESS_KEY, struct("id", *CONFLICT_FIELDS).alias("listing")),
        BUSINESS_KEY,
    )
    mismatch_exprs = [
        when(col(name).isNotNull() & ~equal_null(name, f"listing.{name}"), name)
        for name in CONFLICT_FIELDS
    ]
    mismatched_fields = array_compact(array(*mismatch_exprs))
    diffs = joined.select(
        "file_id",
        "row_no",
        col("listing.id").alias("listing_id"),
        mismatched_fields.alias("fields"),
    )
    return diffs.filter(size("fields") > 0)


def find_value_loss(uploads: DataFrame) -> DataFrame:
    """Count non-null cells that an import coerces to 0 or null, per export and field, with the first example."""
    parse_checks = {
        name: is_number(field_cell(name))
        for name in (*AMOUNT_COLUMNS, *COUNT_COLUMNS)
        if name in EXPORT_HEADERS
    }
    parse_checks |= {
        name: export_date(field_cell(name)).isNotNull() for name in DATE_COLUMNS
    }
    lost_values = [
        when(~is_parseable, field_cell(name)).alias(f"lost_{name}")
        for name, is_parseable in parse_checks.items()
    ]
    non_null_flags = [
        field_cell(name).isNotNull().alias(f"has_{name}") for name in parse_checks
    ]

    def summarize_field_loss(name: str) -> Column:
        lost_row_no = when(isnotnull(f"lost_{name}"), col("row_no"))
        return struct(
            lit(name).alias("field"),
            count_if(f"has_{name}").alias("filled"),
            count(lost_row_no).alias("lost"),
            F.min(lost_row_no).alias("first_row_no"),
            min_by(f"lost_{name}", lost_row_no).alias("example"),
        )

    return (
        parse_mapped_records(uploads, AS_MARKETPLACE)
        .select("file_id", "row_no", *lost_values, *non_null_flags)
        .groupBy("file_id")
        .agg(array(*map(summarize_field_loss, parse_checks)).alias("accounts"))
        .select("file_id", inline("accounts"))
        .filter(col("lost") > 0)
    )


def find_recoverable_amounts(uploads: DataFrame) -> DataFrame:
    """Count and sum formatted amounts such as `$1,200.00`, per export and amount field.

    An import stores these as 0 unless `lenient_money` is enabled.
    """
    amount_cells = [
        field_cell(name).alias(name)
        for name in AMOUNT_COLUMNS
        if name in EXPORT_HEADERS
    ]
    return (
        parse_mapped_records(uploads, AS_MARKETPLACE)
        .select("file_id", *amount_cells)
        .unpivot("file_id", None, "field", "cell")
        .select(
            "file_id",
            "field",
            when(~is_number("cell"), loose_number("cell")).alias("amount"),
        )
        .filter(col("amount").isNotNull())
        .groupBy("file_id", "field")
        .agg(count("*").alias("cells"), money_sum("amount").alias("amount"))
    )
