"""Column-level building blocks shared by every load.

All of these return Spark ``Column`` expressions or apply one ``withColumns`` to a
DataFrame, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text layout of delivered timestamps, and its shape as a regular expression. The
# expression makes parsing strict: the parsed value formats back to the same text.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Day bucket of a partition column, year bucket, and the 17-digit commit instant.
DAY_PATTERN = "yyyyMMdd"
YEAR_PATTERN = "yyyy"
COMMIT_PATTERN = "yyyyMMddHHmmssSSS"

# The end of an open validity interval in a type 2 dimension.
OPEN_END = _dt.datetime(2999, 12, 31, 23, 59, 59)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, pattern: str = TIMESTAMP_PATTERN,
                    shape: str | None = TIMESTAMP_SHAPE) -> Column:
    """Parse text into a timestamp; malformed, empty or NULL text gives NULL.

    ``try_to_timestamp`` already rejects impossible calendar values such as
    February 30; the shape check also rejects unpadded fields and surrounding
    spaces, so a parsed value always formats back to its original text.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def is_valid_timestamp(c: str | Column) -> Column:
    """True when the text parses as a timestamp; never NULL."""
    return F.coalesce(parse_timestamp(c).isNotNull(), F.lit(False))


def cast_timestamps(df: DataFrame, columns: Iterable[str],
                    pattern: str = TIMESTAMP_PATTERN) -> DataFrame:
    """Replace text columns by parsed timestamps in place; bad text becomes NULL.

    Columns that already hold timestamps are left as they are.
    """
    types = dict(df.dtypes)
    todo = {c: parse_timestamp(c, pattern) for c in columns
            if not types[c].startswith("timestamp")}
    return df.withColumns(todo) if todo else df


def day_bucket(c: str | Column, pattern: str = DAY_PATTERN) -> Column:
    """Format a timestamp as bucket text (``yyyyMMdd`` by default); NULL stays NULL."""
    return F.date_format(_col(c), pattern)


def commit_instant(c: str | Column) -> Column:
    """The 17-digit commit instant of a timestamp; text order is time order."""
    return F.date_format(_col(c), COMMIT_PATTERN)


def instant_time(c: str | Column) -> Column:
    """The timestamp of a 17-digit commit instant."""
    text = _col(c)
    return F.to_timestamp(F.concat(F.substring(text, 1, 14), F.lit("."), F.substring(text, 15, 3)), "yyyyMMddHHmmss.SSS")


def instant_of(ts: _dt.datetime) -> str:
    """The commit instant of a Python timestamp, for commits made on the driver."""
    return ts.strftime("%Y%m%d%H%M%S") + f"{ts.microsecond // 1000:03d}"


def timestamp_of(instant: str) -> _dt.datetime:
    """The timestamp of a 17-digit commit instant."""
    base = _dt.datetime.strptime(instant[:14], "%Y%m%d%H%M%S")
    return base.replace(microsecond=int(instant[14:17]) * 1000)


def ts_literal(value: _dt.datetime | str) -> Column:
    """A timestamp constant; text is read as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``.

    A datetime goes through its text too, so it means the session's time zone and
    not that of the machine that builds the plan.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp")


def differs(stored: str | Column, incoming: str | Column) -> Column:
    """Incoming is not NULL and differs from stored, under three-valued logic.

    A NULL stored value makes the comparison unknown, so it is not a difference.
    """
    stored, incoming = _col(stored), _col(incoming)
    return incoming.isNotNull() & (stored != incoming)


def patch_value(stored: str | Column, incoming: str | Column) -> Column:
    """The incoming value where it differs (see ``differs``), else the stored one."""
    return F.when(differs(stored, incoming), _col(incoming)).otherwise(_col(stored))


def same_values(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Every pair is equal, NULL equal to NULL."""
    out = F.lit(True)
    for a, b in zip(left, right, strict=True):
        out = out & a.eqNullSafe(b)
    return out


def normalized_text(c: str | Column) -> Column:
    """Trim surrounding spaces and lower-case; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def empty_as_null(c: str | Column) -> Column:
    """Empty text and NULL as one value (NULL)."""
    c = _col(c)
    return F.when(c != "", c)
