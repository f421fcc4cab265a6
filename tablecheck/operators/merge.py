"""Latest-record reduction and change-feed merges as aggregations.

"Keep the latest row per key" is written as a ``min`` over a struct whose first
field is the negated event time and whose other fields are the tie-breaks and
the payload. ``min`` is partially aggregated before the shuffle, so a key that
holds a large share of the rows is reduced on the map side instead of being
sent whole to one task (as a ranking window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The change operations a merge applies.
INSERT, UPDATE, DELETE = "insert", "update", "delete"
MERGE_OPS = (INSERT, UPDATE, DELETE)


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value, for inputs whose rows with equal keys are copies."""
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str, time_col: str, tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the latest ``time_col``; ties go to the row first in
    ascending order of ``tie_break`` (default: the other columns in table order),
    nulls first. All columns are returned unchanged, in table order."""
    others = [c for c in df.columns if c != key]
    ties = list(tie_break) if tie_break is not None else [c for c in others if c != time_col] + [time_col]
    payload = [c for c in others if c not in ties]
    fields = [(-micros(F.col(time_col))).alias("_t")] + [F.col(c).alias(c) for c in ties + payload]
    best = (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(F.struct(*fields)).alias("_best")))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in others]).select(*df.columns)


def start_events(start: DataFrame, key: str, start_time: str, payload: Sequence[str],
                 keep_from_start: Sequence[str]) -> DataFrame:
    """Current rows as events: (key, _e = (time, priority 0, no change id, no op, payload),
    kept start columns, _ts)."""
    return start.select(
        key,
        F.struct(micros(F.col(start_time)).alias("_t"), F.lit(0).alias("_prio"),
                 F.lit(None).cast("bigint").alias("_cid"), F.lit(None).cast("string").alias("_op"),
                 *[F.col(c) for c in payload]).alias("_e"),
        *[F.col(c).alias(f"_keep_{c}") for c in keep_from_start],
        F.col(start_time).alias("_ts"),
    )


def change_events(changes: DataFrame, start_schema, key: str, change_time: str, change_id: str, op_col: str,
                  payload: Sequence[str], keep_from_start: Sequence[str]) -> DataFrame:
    """Changes with op insert, update or delete as events (priority 1, their change id)."""
    return changes.where(F.col(op_col).isin(list(MERGE_OPS))).select(
        key,
        F.struct(micros(F.col(change_time)).alias("_t"), F.lit(1).alias("_prio"),
                 F.col(change_id).cast("bigint").alias("_cid"), F.col(op_col).alias("_op"),
                 *[F.col(c) for c in payload]).alias("_e"),
        *[F.lit(None).cast(start_schema[c].dataType).alias(f"_keep_{c}") for c in keep_from_start],
        F.col(change_time).alias("_ts"),
    )


def reduce_events(events: DataFrame, key: str, keep_from_start: Sequence[str]) -> DataFrame:
    """The winning event per key (deletes kept as tombstones). Reducing already reduced
    events with new ones gives the same result as reducing everything at once."""
    won = events.groupBy(key).agg(
        F.max(F.struct(F.col("_e"), F.col("_ts"))).alias("_w"),
        *[F.max(f"_keep_{c}").alias(f"_keep_{c}") for c in keep_from_start],
    )
    return won.select(key, F.col("_w._e").alias("_e"), *[f"_keep_{c}" for c in keep_from_start],
                      F.col("_w._ts").alias("_ts"))


def events_to_rows(state: DataFrame, columns: Sequence[str], key: str, start_time: str,
                   payload: Sequence[str], keep_from_start: Sequence[str]) -> DataFrame:
    """Rows of the keys whose winning event is not a delete, with the start table's columns."""
    alive = state.where(F.coalesce(F.col("_e._op"), F.lit("")) != DELETE)
    out = {key: F.col(key), start_time: F.col("_ts")}
    for c in payload:
        out[c] = F.col("_e")[c]
    for c in keep_from_start:
        out[c] = F.col(f"_keep_{c}")
    return alive.select(*[out[c].alias(c) for c in columns])


def merge_events(start: DataFrame, changes: DataFrame, key: str, start_time: str, change_time: str,
                 change_id: str, op_col: str, payload: Sequence[str], keep_from_start: Sequence[str]) -> DataFrame:
    """Apply changes to a start table by upsert and delete; the latest event per key wins.

    Events are the start rows (at ``start_time``) and the changes (at ``change_time``,
    only ops insert, update and delete). At equal times a change beats the start
    row and a larger ``change_id`` wins. A winning delete removes the key; a winning
    insert or update takes ``payload`` from the change (nulls included), the change
    time as ``start_time`` and ``keep_from_start`` columns from the start row.

    Returns one row per surviving key with the start table's columns.
    """
    events = start_events(start, key, start_time, payload, keep_from_start).unionByName(
        change_events(changes, start.schema, key, change_time, change_id, op_col, payload, keep_from_start))
    state = reduce_events(events, key, keep_from_start)
    return events_to_rows(state, start.columns, key, start_time, payload, keep_from_start)
