"""Deliveries that reach a stream in the wrong order, applied in the right one.

Every arrival carries its number in the true order. The stream's state holds back those
whose predecessors are missing and lets them go, in order, once the gap closes. State and
progress lie in the same checkpoint, so a restart neither loses nor repeats one. The state
knows a delivery's number and time, not its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stowline.functions.columns import DAY_PATTERN
from stowline.operators.keyed import KeySpec
from stowline.plans import shop
from stowline.plans.keyed_table import KeyedTable
from stowline.streaming.deliveries import DeliveryApplier, keyed_upsert_step, run_stream


def _release(_: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Deliveries whose turn has come; the others stay in the state. A number already applied is ignored."""
    turn, numbers, batches, times = state.get if state.exists else (1, [], [], [])
    held = dict(zip(numbers, zip(batches, times)))
    for part in arrived:
        for number, batch, time in part[["number", "batch_id", "micros"]].itertuples(index=False):
            if number >= turn:
                held.setdefault(int(number), (int(batch), int(time)))
    free = []
    while turn in held:
        free.append((turn, *held.pop(turn)))
        turn += 1
    state.update((turn, list(held), [b for b, _ in held.values()], [t for _, t in held.values()]))
    yield pd.DataFrame(free, columns=["number", "batch_id", "micros"]).astype("int64")


def in_order(arrivals: DataFrame) -> DataFrame:
    """A stream of ``number`` (1, 2, 3, ...), ``batch_id`` and ``delivered_at`` in order of number, each once."""
    rows = arrivals.select("number", "batch_id", F.unix_micros("delivered_at").alias("micros"), F.lit(0).alias("all"))
    freed = rows.groupBy("all").applyInPandasWithState(
        _release, "number long, batch_id long, micros long", "turn long, numbers array<long>, batches array<long>, times array<long>",
        "append", GroupStateTimeout.NoTimeout)
    return freed.select("number", "batch_id", F.timestamp_micros("micros").alias("delivered_at"))


def ordered_upsert_stream(spark: SparkSession, arrivals: DataFrame, feed: DataFrame, root: str) -> tuple[KeyedTable, Callable[[], None]]:
    """A customer table under ``root`` and the job that upserts arrivals into it in their true order.

    A gap that closes can let go of many deliveries at once. They are applied in two writes, so a
    stop repeats one half at most.
    """
    table = KeyedTable(spark, f"{root}/table", KeySpec("id", "date", shop.CUSTOMER_ORDER), shop.CUSTOMER_TABLE, folders=False)
    handle = DeliveryApplier(table, feed, keyed_upsert_step(table, "created_date", DAY_PATTERN, f"{root}/quarantine"), writes=2)
    # The state is a single group of deliveries, so more parts would only be empty tasks.
    return table, lambda: run_stream(in_order(arrivals), f"{root}/checkpoint", handle, state_parts=1)
