"""As-of joins: what was last known at the time of an event.

States (such as ladder snapshots) are turned into intervals, each from its own
time to that of the next state. Time is cut into slots, and every slot also gets
the state that was in force when it began. So each event finds its state within
its own slot. If the intervals are few enough to be sent to every executor, events
stay where they are. Otherwise the join is dealt out by keys and slot: events that
all share one key still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.session import checkpoint_root

HOUR_MICROS = 3_600_000_000
#: Up to so many intervals are sent to every executor (about 100 bytes each).
LISTED_INTERVALS = 1_000_000


def join_latest(events: DataFrame, states: DataFrame, on: Sequence[str], at: str, since: str, slot: int = HOUR_MICROS) -> DataFrame:
    """Every event with the columns of the latest state that has equal `on` columns and `since` <= `at`.

    `at` and `since` are whole numbers, such as microseconds. States are unique
    in `on` and `since`. Events without an earlier state, or with a null key or
    time, get nulls. The window that carries states forward has one row for each
    slot of a key, so choose slots that keep their number moderate.
    """
    number = lambda column: F.floor(F.col(column) / slot)
    values = [name for name in states.columns if name not in on]
    keyed = states.withColumn("_slot", number(since))
    last = keyed.groupBy(*on, "_slot").agg(F.max_by(F.struct(*values), since).alias("_last"))
    wanted = events.select(*on, number(at).alias("_slot")).distinct()
    earlier = Window.partitionBy(*on).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        wanted.join(last, [*on, "_slot"], "full")
        .select(*on, "_slot", F.last("_last", ignorenulls=True).over(earlier).alias("_last"))
        .where("_last is not null")
        .select(*on, "_slot", "_last.*")
    )
    following = Window.partitionBy(*on, "_slot").orderBy(since)
    intervals = keyed.unionByName(carried).withColumn("_until", F.lead(since).over(following))
    checkpoint_root(events.sparkSession)
    intervals = intervals.checkpoint()
    if intervals.count() <= LISTED_INTERVALS:
        intervals = F.broadcast(intervals)
    event, state = events.withColumn("_slot", number(at)).alias("event"), intervals.alias("state")
    same = [F.col(f"event.{name}") == F.col(f"state.{name}") for name in [*on, "_slot"]]
    in_force = (F.col(f"state.{since}") <= F.col(f"event.{at}")) & (F.col("state._until").isNull() | (F.col(f"event.{at}") < F.col("state._until")))
    condition = in_force
    for equal in same:
        condition = equal & condition
    return event.join(state, condition, "left").select(*[f"event.{name}" for name in events.columns], *[f"state.{name}" for name in values])
