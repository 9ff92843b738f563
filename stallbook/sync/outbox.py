"""Push sync changes through a transactional outbox so that an interruption neither loses nor duplicates them.

Changes are first committed to the outbox, each with a `request_id` and a wave (a batch of requests). Each
wave is sent and its responses are committed before the next begins. After an interruption, only the in-flight
wave has an unknown outcome. It is resent with the same name and request ids, which lets the connector, or the
marketplace's idempotency check, deduplicate requests that were already delivered.
"""

import math
import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    lit,
    md5,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from stallbook.operators.ordering import number_rows
from stallbook.schemas import BOOLEAN, LISTINGS, LONG, TEXT, Table, record
from stallbook.session import checkpointed, get_shared_dir, register_pickle_by_value
from stallbook.sources.files import HadoopFileSystem, temp_sibling_path
from stallbook.sources.overlooked import resolve_arrow_path
from stallbook.sources.store import Store
from stallbook.sync.adapters import call_for_batch
from stallbook.sync.items import COMPARED_FIELDS
from stallbook.sync.outcomes import PLAIN_SUCCESS, reply_outcome
from stallbook.sync.reconcile import (
    index_items,
    build_listing_index,
    join_indexes,
    with_action,
)
from stallbook.sync.remote import report_items

register_pickle_by_value(__name__)

WAVE_SIZE = 1_000_000
CHUNK_SIZE = 500

_REQUEST_FIELDS = {
    "request_id": TEXT,
    "item_key": TEXT,
    "call_kind": TEXT,
    "had_remote": BOOLEAN,
}
_REQUEST_FIELDS |= LISTINGS.types(*COMPARED_FIELDS)
REQUEST_SCHEMA = record(**_REQUEST_FIELDS)
# `report_id` is the latest report containing the key when the request was created; `push` identifies the run.
OUTBOX = Table(
    "push_outbox", record(**_REQUEST_FIELDS, report_id=LONG, push=TEXT, wave_no=LONG)
)
LAST_PUSHES = Table(
    "last_pushes",
    record(**OUTBOX.types(), action=TEXT, reason=TEXT, error=TEXT),
    key=("item_key",),
)

# Takes a wave's requests and its name. Returns `request_id`, `reply` and `error` for each request.
Connector = Callable[[DataFrame, str], DataFrame]


def feed_connector(output_dir: str) -> Connector:
    """Return a connector that publishes each wave atomically, and only once, as a JSON Lines bulk feed directory."""

    def write_feed(requests: DataFrame, wave_name: str) -> DataFrame:
        fs = HadoopFileSystem(requests.sparkSession)
        feed_path = f"{output_dir}/{wave_name}"
        if not fs.exists(feed_path):
            temp_path = temp_sibling_path(feed_path)
            requests.write.json(temp_path, ignoreNullFields=False)
            fs.publish(temp_path, feed_path)
        return requests.select(
            "request_id", lit(PLAIN_SUCCESS).alias("reply"), lit(None).alias("error")
        )

    return write_feed


def call_connector(
    send: Callable[[dict], object],
    journal_dir: str | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> Connector:
    """Return a connector that calls `send` for each request on the executors.

    `send` should forward `request_id` as the idempotency key. Responses are saved to `journal_dir` as soon as each
    chunk of about `chunk_size` requests completes, so only incomplete chunks are resent after an interruption or a
    lost task. Without `journal_dir`, the journal lasts only for the lifetime of the application.
    """

    def send_wave(requests: DataFrame, wave_name: str) -> DataFrame:
        spark = requests.sparkSession
        wave_dir = HadoopFileSystem(spark).absolute(
            f"{journal_dir or get_shared_dir(spark)}/{wave_name}"
        )

        def send_chunk(chunk: pa.Table) -> pa.Table:
            fs, base_path = resolve_arrow_path(wave_dir)
            path = f"{base_path}/{chunk['chunk'][0]}.parquet"
            temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
            if not fs.get_file_info(path).is_file:
                batches = chunk.drop_columns("chunk").to_batches()
                responses = [
                    call_for_batch(batch, send, ["request_id"]) for batch in batches
                ]
                fs.create_dir(base_path)
                pq.write_table(
                    pa.Table.from_batches(responses), temp_path, filesystem=fs
                )
                fs.move(temp_path, path)
            return pq.ParquetFile(path, filesystem=fs).read()

        chunk_no = pmod(
            xxhash64("request_id"), lit(math.ceil(requests.count() / chunk_size) or 1)
        )
        chunks = requests.withColumn("chunk", chunk_no).repartition(
            spark.sparkContext.defaultParallelism, "chunk"
        )
        return chunks.groupBy("chunk").applyInArrow(
            send_chunk, "request_id string, reply string, error string"
        )

    return send_wave


def push_changes(
    store: Store,
    listings: DataFrame,
    reports: DataFrame,
    connector: Connector,
    deletes: bool = False,
    wave_size: int = WAVE_SIZE,
) -> DataFrame:
    """Resume any interrupted push, send the remaining changes, and return the latest push for each key.

    The last push for a key is assumed to be its remote state until a newer report contains that key, so a change
    and its reversal are each sent once. Failed requests are retried by the next run with the same request id.
    Each wave holds at most `wave_size` requests.
    """
    if wave_size < 1:
        raise ValueError("A wave must hold at least one request")
    _send_pending_waves(store, connector)
    with store.transaction() as transaction:
        requests = _build_requests(
            listings, reports, transaction.read(LAST_PUSHES), deletes
        )
        # This ordering puts each wave in its own files, so reading one wave skips the other files.
        numbered = number_rows(
            checkpointed(requests), ["request_id"], "number", after=-1
        )
        wave_columns = {
            "push": lit(uuid.uuid4().hex),
            "wave_no": expr(f"number DIV {wave_size}"),
        }
        transaction.replace(
            OUTBOX, numbered.withColumns(wave_columns).select(OUTBOX.columns)
        )
    _send_pending_waves(store, connector)
    return store.read(LAST_PUSHES).select(
        "item_key", "request_id", "action", "reason", "error"
    )


def _build_requests(
    listings: DataFrame, reports: DataFrame, last_pushes: DataFrame, deletes: bool
) -> DataFrame:
    remote = report_items(reports).withColumn("report_id", col("ordinal.report_id"))
    joined = join_indexes(
        build_listing_index(listings),
        index_items(remote, ["report_id", *COMPARED_FIELDS]),
        deletes,
    )
    pushed_item = when(
        col("call_kind") == "upsert", struct("report_id", *COMPARED_FIELDS)
    ).alias("item")
    last_push = struct(
        "request_id", "report_id", "had_remote", "action", pushed_item
    ).alias("last")
    joined = joined.join(
        last_pushes.select("item_key", last_push),
        "item_key",
        "full" if deletes else "left",
    )

    is_push_current = col("last").isNotNull() & equal_null(
        "last.report_id", "remote.report_id"
    )
    effective_remote = when(is_push_current, col("last.item")).otherwise(col("remote"))
    push_failed = is_push_current & (col("last.action") == "errors")
    overrides = {
        "remote": effective_remote,
        "report_id": col("remote.report_id"),
        "failed": push_failed,
    }
    compared = with_action(joined.withColumns(overrides))

    is_delete = col("local").isNull()
    is_unchanged = (col("action") == "skipped") | is_delete & col("remote").isNull()
    local_columns = [f"local.{name}" for name in COMPARED_FIELDS]
    # Hash in the key's previous request id so that the id is unique even when a price reverts to an earlier value.
    new_id = md5(
        to_json(
            struct("item_key", "action", "report_id", *local_columns, "last.request_id")
        )
    )
    had_remote = when(col("failed"), col("last.had_remote")).otherwise(
        col("remote").isNotNull()
    )
    return compared.filter(~is_unchanged | col("failed")).select(
        when(is_unchanged, col("last.request_id"))
        .otherwise(new_id)
        .alias("request_id"),
        "item_key",
        when(is_delete, "delete").otherwise("upsert").alias("call_kind"),
        (is_delete | had_remote).alias("had_remote"),
        *local_columns,
        "report_id",
    )


def _send_pending_waves(store: Store, connector: Connector) -> None:
    """Send every wave after the last one with committed responses."""
    snapshot = store.snapshot()
    outbox = snapshot.read(OUTBOX)
    push_id, last_wave = outbox.agg(F.max("push"), F.max("wave_no")).first()
    if push_id is None:
        return
    (next_wave,) = (
        snapshot.read(LAST_PUSHES)
        .filter(col("push") == push_id)
        .agg(F.max("wave_no") + 1)
        .first()
    )
    for wave_no in range(next_wave or 0, last_wave + 1):
        requests = outbox.filter(col("wave_no") == wave_no)
        # Checkpoint eagerly so that recomputation in a later stage cannot repeat the calls.
        responses = checkpointed(
            connector(requests.select(REQUEST_SCHEMA.names), f"{push_id}-{wave_no}")
        )
        results = requests.join(
            responses.withColumn("answered", lit(True)), "request_id", "left"
        )
        error = when(col("answered"), col("error").cast("string")).otherwise(
            "no answer"
        )
        outcomes = results.withColumn("error", error).withColumns(reply_outcome())
        with store.transaction() as transaction:
            transaction.merge(LAST_PUSHES, outcomes.select(LAST_PUSHES.columns))
