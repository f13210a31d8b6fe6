"""UTC calendar parts that hold whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO 8601 date-time with seconds, optional fraction and a mandatory offset or Z.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
#: RFC 3339 date-time (``T``/``Z`` in either case).
RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})\z"


_MINUTE, _HOUR, _DAY = 60_000_000, 3_600_000_000, 86_400_000_000  # microseconds


def _whole(ts: Column, unit: int) -> Column:
    """Whole units since the epoch; session zones with skipped or repeated hours play no part."""
    return F.floor(F.unix_micros(ts) / F.lit(unit))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(_whole(ts, _DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(_whole(ts, _HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(_whole(ts, _HOUR) * _HOUR)


def utc_part(ts: Column, part: str) -> Column:
    if part == "hour":
        return utc_hour(ts)
    return {"year": F.year, "month": F.month, "day": F.dayofmonth}[part](utc_date(ts))


def utc_hhmm(ts: Column) -> Column:
    return F.format_string("%02d:%02d", utc_hour(ts), F.pmod(_whole(ts, _MINUTE), F.lit(60)).cast("int"))


def iso_to_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string that carries an offset or ``Z``; anything else is null."""
    cast = F.try_to_timestamp(
        F.regexp_replace(text, "Z$", "+00:00"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")
    )
    return F.when(text.rlike(ISO_WITH_OFFSET), cast)


def is_rfc3339(text: Column) -> Column:
    normal = F.regexp_replace(F.regexp_replace(text, "[Tt]", "T"), "[Zz]$", "+00:00")
    normal = F.regexp_replace(normal, r"(?<=T\d{2}:\d{2}:)60", "59")  # a leap second is a valid time
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return text.rlike(RFC3339) & parsed.isNotNull()
