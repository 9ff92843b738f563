"""DuckDB reference SQL that defines the expected results of the run queries in tests."""

from stallbook.functions.sql import (
    expand_template,
    parse_item_time,
    to_utc,
    format_utc_iso,
)
from stallbook.sync.outcomes import ACTIONS

RECORD_SYNC_RUNS = f"""
WITH opened AS (
    FROM sync_runs
    UNION ALL
    SELECT run_id, {format_utc_iso("happened_at")}, NULL, source, 0, 0, NULL FROM run_events
    WHERE kind = 'begin' AND run_id NOT IN (SELECT id FROM sync_runs)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY happened_at, event_id) = 1
), ends AS (
    FROM run_events WHERE kind = 'end'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY happened_at DESC, event_id DESC) = 1
)
SELECT r.* REPLACE (coalesce({format_utc_iso("happened_at")}, ended_at) AS ended_at,
                    {expand_template("if(run_id IS NULL, r.@, e.@) AS @", ("items_seen", "offers_seen", "notes"))})
FROM opened r LEFT JOIN ends e ON id = run_id"""

PUSH_OUTCOMES = """
SELECT DISTINCT result_id, run_id, item_key,
       CASE WHEN p.error NOTNULL THEN 'errors'
            WHEN call_kind = 'delete' THEN if(reply IN ('true', 'deleted'), 'deleted', 'skipped')
            WHEN reply = 'true' THEN if(had_remote, 'updated', 'added')
            WHEN reply IN ('added', 'updated', 'deleted') THEN reply ELSE 'skipped' END AS action,
       CASE WHEN call_kind = 'delete' THEN if(p.error NOTNULL, 'delete_remote_item', 'reconcile-delete')
            ELSE if(p.error NOTNULL, 'upsert_remote_item', 'upsert') END AS reason,
       coalesce(p.error, '') AS error
FROM push_results p"""

PUSH_RETRY_QUEUE = f"""
WITH series AS (
    SELECT *, row_number() OVER backwards AS age FROM (SELECT DISTINCT * FROM push_results)
    WINDOW backwards AS (PARTITION BY item_key ORDER BY answered_at DESC, result_id DESC)
    QUALIFY bool_and(error NOTNULL) OVER backwards
)
SELECT item_key, count(*) AS failures, {to_utc("min(answered_at)")} AS failing_since,
       {expand_template("arg_min(@, age) AS @", ("run_id", "call_kind", "error"))}
FROM series GROUP BY item_key"""


def _run_durations_sql(runs_relation: str) -> str:
    return f"""
    SELECT *, (epoch_us(ended) - epoch_us(started)) / 1e6 AS seconds
    FROM (SELECT *, {parse_item_time("started_at")} AS started, {parse_item_time("ended_at")} AS ended FROM {runs_relation})"""


RUN_ROLLUPS = f"""
WITH counted AS (
    SELECT id, ended, trunc(seconds)::BIGINT AS duration_sec, {expand_template("count(*) FILTER (action = '@') AS @", ACTIONS)}
    FROM ({_run_durations_sql("sync_runs")}) LEFT JOIN ({PUSH_OUTCOMES}) ON id = run_id GROUP BY ALL
)
SELECT id AS run_id, {expand_template("@", ACTIONS)}, errors > 0 AS failed, duration_sec,
       strftime(ended, '%Y%m%d-%H%M%S') || ' |' || concat({expand_template("' @=', @", ACTIONS)})
           || ' duration_sec=' || duration_sec || '.0' AS log_line
FROM counted"""

RUN_HEALTH_DAILY = f"""
SELECT started::DATE AS run_day, source, count(*) AS runs, count(*) FILTER (ended IS NULL) AS open_runs,
       count(*) FILTER (id IN (SELECT run_id FROM push_results WHERE error NOTNULL)) AS failed_runs,
       sum(coalesce(items_seen, 0))::BIGINT AS items_seen,
       median(seconds) FILTER (seconds >= 0) AS median_sec, max(seconds) FILTER (seconds >= 0) AS max_sec
FROM ({_run_durations_sql(f"({RECORD_SYNC_RUNS})")}) GROUP BY run_day, source"""

OVERLAPPING_RUNS = f"""
WITH spans AS (FROM ({_run_durations_sql("sync_runs")}) WHERE started < ended)
SELECT r.id AS run_id, r.source, r.started AS began_at, count(*) AS running
FROM spans r JOIN spans other
  ON other.source IS NOT DISTINCT FROM r.source AND (other.started, other.id) < (r.started, r.id)
 AND other.ended > r.started
GROUP BY ALL"""
