"""As-of (point-in-time) join: match each event to the state in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup, union_all
from tillworks.operators.ordered import forward_fill

MAX_SHORT_HISTORY_ROWS = 64


def asof_join(
    events: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    event_order: Sequence[str],
    state_order: Sequence[str],
    max_short_history: int = MAX_SHORT_HISTORY_ROWS,
) -> DataFrame:
    """Add a `state` struct with the key's latest state at or before the event time, or null.

    Each ordering lists the time column first, then tie-breakers that make it unique. Null keys and
    timestamps never match, and all events are preserved.

    Keys with at most `max_short_history` states use a range join, which avoids sorting events and
    compares each with at most that many states. Keys with longer histories are unioned and
    forward-filled in time order, so cost stays linear in the events and states of a hot key.
    """
    key = list(key)
    states = states.dropna(subset=[*key, state_order[0]])
    hot_keys = (
        states.groupBy(*key)
        .count()
        .filter(F.col("count") > max_short_history)
        .select(*key)
    )
    if hot_keys.isEmpty():
        return _asof_join_by_range(events, states, key, event_order, state_order)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [lookup(side, hot_keys, key, how) for side in (events, states)]

    range_result = _asof_join_by_range(
        *filter_inputs("left_anti"), key, event_order, state_order
    )
    union_result = _asof_join_by_union(
        *filter_inputs("left_semi"), key, event_order, state_order
    )
    return range_result.unionByName(union_result).select(*events.columns, "state")


def _asof_join_by_range(
    events: DataFrame,
    states: DataFrame,
    key: list[str],
    event_order: Sequence[str],
    state_order: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*state_order)
    intervals = states.select(
        F.struct(*sorted(states.columns)).alias("state"),
        F.lead(state_order[0]).over(window).alias("_until"),
    )
    event_time = F.col(event_order[0])
    state = F.col("state")
    valid_to = F.col("_until")
    condition = (state[state_order[0]] <= event_time) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    for name in key:
        condition &= F.col(name) == state[name]
    return lookup(events, intervals, condition).drop("_until")


def _asof_join_by_union(
    events: DataFrame,
    states: DataFrame,
    key: list[str],
    event_order: Sequence[str],
    state_order: Sequence[str],
) -> DataFrame:
    def to_timeline(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
        return df.select(
            *key,
            F.col(order[0]).alias("_moment"),
            F.struct(*order).alias(f"_{name}_order"),
            F.struct(*sorted(df.columns)).alias(f"_{name}"),
        )

    timeline = union_all(
        [
            to_timeline(states, state_order, "state"),
            to_timeline(events, event_order, "event"),
        ]
    )
    # A state's _event_order is null and sorts first, so it precedes events with the same timestamp.
    order = ["_moment", "_event_order", "_state_order"]
    filled = forward_fill(timeline, key, order, F.col("_state"), "state")
    return filled.filter(F.col("_event").isNotNull()).select("_event.*", "state")
