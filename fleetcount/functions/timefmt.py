"""UTC calendar parts and ISO 8601 text for timestamps, independent of the session time zone.

All arithmetic goes through ``unix_micros`` so hour and day boundaries are UTC whatever
``spark.sql.session.timeZone`` says, and everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date in UTC; 23:59:59.999999 stays on its own date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock time of ``ts`` as TIMESTAMP_NTZ, for formatting without zone shifts."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def iso_micros_offset(ts) -> Column:
    """``2026-03-02T05:15:58.482400+00:00``: six fraction digits and an explicit offset."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def _fraction_if_any(ts) -> Column:
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000))
    return F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def iso_zulu(ts) -> Column:
    """``2026-03-02T05:15:58.482400Z``; the fraction appears only when it is not zero."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss"), _fraction_if_any(ts), F.lit("Z"))


def python_str_time(ts) -> Column:
    """``2026-03-02 05:15:58.482400+00:00``, the way Python prints an aware UTC datetime."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss"), _fraction_if_any(ts), F.lit("+00:00"))


# ISO 8601 date-time that carries an explicit offset (Z or +hh:mm); the offset is required.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_iso_with_offset(text) -> Column:
    """Parse ISO 8601 text with an offset into a TIMESTAMP; null when it does not conform."""
    t = _col(text)
    return F.when(t.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(t)).otherwise(F.lit(None).cast("timestamp"))
