"""Join rows with the versions that were valid at their time, however many rows a key has.

Time is cut into slots. A version stands in every slot that it touches, a row in one, and
they are joined on key and slot: the rows of a busy key are spread over its slots instead
of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 86_400


def _slot(time: str | Column, days: int) -> Column:
    return F.floor(F.unix_seconds(time) / F.lit(days * DAY))


def join_valid(rows: DataFrame, versions: DataFrame, key: tuple[str, str], at: str, start: str, end: str, days: int = 30) -> DataFrame:
    """``rows`` with each version valid at time ``at`` (``start`` <= ``at`` < ``end``), or NULLs if there is none.

    ``key`` names the key column of both sides; apart from it their columns must differ.
    Versions are repeated once a slot of ``days`` days, but only within the time that
    ``rows`` span, so open ends cost nothing.
    """
    span = rows.agg(F.unix_micros(F.min(at)), F.unix_micros(F.max(at))).first()
    first, last = (F.timestamp_micros(F.lit(t).cast("long")) for t in span)
    inside = versions.where((F.col(start) <= last) & (F.col(end) > first))
    slots = F.sequence(_slot(F.greatest(F.col(start), first), days), _slot(F.least(F.col(end), last), days))
    spread = inside.withColumns({"_version_slot": F.explode(slots)})
    placed = rows.withColumn("_slot", _slot(at, days))
    valid = ((placed[key[0]] == spread[key[1]]) & (F.col("_slot") == F.col("_version_slot"))
             & (F.col(start) <= F.col(at)) & (F.col(at) < F.col(end)))
    return placed.join(spread, valid, "left").drop("_slot", "_version_slot")
