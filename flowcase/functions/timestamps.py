"""Timestamp parsing that does not depend on the session time zone.

Tracker times arrive as ISO text with a numeric offset
(``2024-01-01T13:10:55.544+0100``); some fields hold bare dates or junk.  The
local part is read as ``TIMESTAMP_NTZ`` and the offset is subtracted, so the
result is the UTC wall time whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_OFFSET = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)([+-])(\d{2}):?(\d{2})$"
ISO_ZULU = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)Z$"
BARE_DATE = r"^\d{4}-\d{2}-\d{2}$"

# Zone of the deployment calendar: deployment dates are reported as its wall time.
DEPLOYMENT_ZONE = "Europe/Luxembourg"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_offset_utc(col: Column | str) -> Column:
    """ISO text with an offset (or ``Z``) as its UTC wall time; any other text gives null."""
    c = _c(col)
    local = F.regexp_extract(c, ISO_OFFSET, 1).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(c, ISO_OFFSET, 2) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = (
        F.regexp_extract(c, ISO_OFFSET, 3).try_cast("int") * 60
        + F.regexp_extract(c, ISO_OFFSET, 4).try_cast("int")
    ) * sign
    with_offset = F.timestamp_add("MINUTE", -minutes, local)
    zulu = F.regexp_extract(c, ISO_ZULU, 1).try_cast("timestamp_ntz")
    return (
        F.when(c.rlike(ISO_OFFSET), with_offset)
        .when(c.rlike(ISO_ZULU), zulu)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def iso_or_date_utc(col: Column | str) -> Column:
    """Like :func:`iso_offset_utc`, and a bare ``yyyy-MM-dd`` becomes midnight UTC."""
    c = _c(col)
    return F.when(c.rlike(BARE_DATE), c.try_cast("timestamp_ntz")).otherwise(iso_offset_utc(c))


def local_time(utc_wall: Column | str, zone: str = DEPLOYMENT_ZONE) -> Column:
    """Convert a UTC wall time (``TIMESTAMP_NTZ``) to the wall time of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(utc_wall))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed hours from ``start`` to ``end`` (both wall times of one zone) as a double."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(3_600_000_000.0)


# Issue-log fields holding tracker times or dates.
LOG_TIME_FIELDS = ("lastviewed", "resolutiondate", "updated", "duedate", "created")


def parse_timestamps(df, cols=LOG_TIME_FIELDS):
    """Replace each text column in ``cols`` by its UTC wall time (bare dates as midnight; junk null)."""
    for c in cols:
        if c in df.columns:
            df = df.withColumn(c, iso_or_date_utc(c))
    return df
