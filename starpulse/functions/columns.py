"""Scalar column helpers: clocks, ids and batch stamps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  The session clock must be UTC (see ``session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest BIGINT; used to sort NULL numbers below every real value in max_by keys.
LONG_MIN = -(2**63)


def utc_date_text(ts: Column) -> Column:
    """'yyyy-MM-dd' of a timestamp in UTC, the date key of ingest-time rollups."""
    return F.date_format(ts, "yyyy-MM-dd")


def hour_slot(ts: Column) -> Column:
    """'yyyy-MM-dd/HH' hour slot; sorts as text in time order."""
    return F.date_format(ts, "yyyy-MM-dd/HH")


def slot_start(slot: Column) -> Column:
    """Start of an hour slot as a timestamp, NULL for malformed slots."""
    return F.try_to_timestamp(slot, F.lit("yyyy-MM-dd/HH"))


def crawl_date(event_time: Column) -> Column:
    """The crawl date: first ten characters of the crawl time read as 'yyyy-MM-dd', NULL if invalid."""
    return F.try_to_timestamp(F.substring(event_time, 1, 10), F.lit("yyyy-MM-dd")).cast("date")


# ISO-8601 with an optional fraction and a required offset ('Z' or +HH:MM).
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text with an offset to a timestamp; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(ISO_OFFSET_PATTERN))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text 'yyyy-MM-ddTHH:mm:ss.ffffff+00:00'; the fraction is left out when it is zero.

    This is the text form Python's ``datetime.isoformat`` gives a UTC time, which
    record ids are hashed from, so both branches matter for id parity.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(frac)


def md5_id(*parts: Column) -> Column:
    """Lower-hex MD5 of the parts joined by ':'; NULL when any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def crawl_batch_stamp(started_at: dt.datetime, ts: Column) -> Column:
    """Batch id '<process start yyyyMMddHHmmss>_<epoch ms of the poll>'."""
    start = started_at.astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return F.concat(F.lit(start + "_"), F.unix_millis(ts).cast("string"))


def language_id(name: Column) -> Column:
    """Language id: the first 15 hex digits of the name's MD5, as a number."""
    return F.conv(F.substring(F.md5(name), 1, 15), 16, 10).cast("bigint")
