"""Column expressions that take an access-log line apart.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Parsing is positional, like the site's
original format: the line is split on each single space, so a request path
holding a space shifts every later token.

Line layout (0-based tokens)::

    0 ip   1 -   2 -   3 [dd/MM/yyyy:HH:mm:ss   4 +ZZZZ]   5 "METHOD   6 PATH
    7 HTTP/1.1"   8 STATUS   9 SIZE   10 "REFERER-URL"   11.. agent and params
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse import SITE_ZONE

MIN_TOKENS = 11
"""A line needs tokens 0 to 10 to carry an address, a time, a size and a URL."""

LOG_TIME_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
"""Exact shape of a bracketed time, ``dd/MM/yyyy:HH:mm:ss +HHMM``: two-digit fields,
four-digit year, signed four-digit offset."""

MAX_OFFSET_MINUTES = 18 * 60
"""Largest UTC offset a time may carry (the range of ``java.time.ZoneOffset``)."""

INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"
"""An optional sign and ASCII digits, nothing else (no spaces, no decimal point)."""

IPV4_SHAPE = r"\A([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

# Reject reasons, in the order the checks are applied; the first failure wins.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_URL = "bad_url"
BAD_COURSE_ID = "bad_course_id"
BAD_TRAFFIC = "bad_traffic"
REJECT_REASONS = [TOO_FEW_FIELDS, BAD_TIMESTAMP, BAD_URL, BAD_COURSE_ID, BAD_TRAFFIC]

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def tokens(line: Column) -> Column:
    """Trailing spaces dropped, then split on each single space; empty tokens are kept."""
    return F.split(F.rtrim(line), " ", -1)


def token(toks: Column, i: int) -> Column:
    """Token ``i`` (0-based), null when the line is shorter."""
    return F.get(toks, i)


def strict_bigint(text: Column) -> Column:
    """``text`` as BIGINT when it is exactly an optional sign plus digits that fit; else null.

    A plain cast would trim white space and accept ``' 512'``; the shape check
    refuses it, and ``try_cast`` turns an overflow into null instead of an error.
    """
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("bigint"))


def raw_log_time(toks: Column) -> Column:
    """Tokens 3 and 4 joined by one space, brackets kept: ``[01/03/2024:09:00:00 +0800]``."""
    return F.concat(token(toks, 3), F.lit(" "), token(toks, 4))


def bracketed(text: Column) -> Column:
    """The text between the first ``[`` and the last ``]``; empty when there is none.

    Plain position arithmetic: the last ``]`` sits just before the text that
    follows it, which ``substring_index`` returns.
    """
    first = F.instr(text, "[")
    last = F.length(text) - F.length(F.substring_index(text, "]", -1))
    return F.when((first > 0) & (last > first), F.substring(text, first + 1, last - first - 1)).otherwise(F.lit(""))


def log_time_fields(raw_time: Column) -> Column:
    """The numeric fields of a bracketed log time, or null when its shape is wrong.

    ``[01/03/2024:09:00:00 -0500]`` gives ``[1, 3, 2024, 9, 0, 0, -1, 5, 0]``:
    day, month, year, hour, minute, second, offset sign, offset hours and
    minutes. Once the shape is checked every field has a fixed position.
    """
    inner = bracketed(raw_time)
    positions = [(1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2)]
    numbers = [F.substring(inner, p, n).cast("int") for p, n in positions]
    sign = F.when(F.substring(inner, 21, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = [F.substring(inner, 22, 2).cast("int"), F.substring(inner, 24, 2).cast("int")]
    return F.when(inner.rlike(LOG_TIME_SHAPE), F.array(*numbers, sign, *offset))


def days_in_month(year: Column, month: Column) -> Column:
    """Number of days of ``month`` in ``year`` (proleptic Gregorian calendar)."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    long_month = (month + F.when(month >= 8, 1).otherwise(0)) % 2 == 1
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(long_month, 31)
        .otherwise(30)
    )


def days_since_epoch(year: Column, month: Column, day: Column) -> Column:
    """Days from 1970-01-01 to a valid civil date, by integer arithmetic (civil-to-days)."""
    y = (year - F.when(month <= 2, 1).otherwise(0)).cast("bigint")
    era = F.floor(y / 400)
    yoe = y - era * 400
    mp = (month + 9) % 12
    doy = F.floor((153 * mp + 2) / 5) + day - 1
    doe = yoe * 365 + F.floor(yoe / 4) - F.floor(yoe / 100) + doy
    return era * 146097 + doe - 719468


TIME_FIELDS = ["day", "month", "year", "hour", "minute", "second", "sign", "off_h", "off_m"]
"""Names of the entries of :func:`log_time_fields`, in order."""


def epoch_from_parts(day: Column, month: Column, year: Column, hour: Column, minute: Column, second: Column,
                     sign: Column, off_h: Column, off_m: Column) -> Column:
    """Epoch seconds of a local date-time and UTC offset, or null when they name no real
    instant (``31/02``, hour 24, second 60, an offset beyond 18 hours).

    All integer arithmetic: Spark's timestamp arithmetic on local date-times
    consults the session time zone and would move times that fall into its
    daylight-saving gap.
    """
    offset = off_h * 60 + off_m
    ok = (
        month.between(1, 12)
        & day.between(1, days_in_month(year, month))
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & (off_m <= 59)
        & (offset <= MAX_OFFSET_MINUTES)
    )
    clock = hour * 3600 + minute * 60 + second - sign * offset * 60
    return F.when(ok, days_since_epoch(year, month, day) * 86400 + clock)


def epoch_from_fields(fields: Column) -> Column:
    """Epoch seconds of the fields of :func:`log_time_fields`, or null (see :func:`epoch_from_parts`)."""
    return epoch_from_parts(*[F.get(fields, i) for i in range(len(TIME_FIELDS))])


def log_instant(fields: Column) -> Column:
    """The absolute instant that the fields of :func:`log_time_fields` denote, or null.

    Null unless the text between the brackets has exactly the shape
    ``dd/MM/yyyy:HH:mm:ss +ZZZZ`` and is a real instant: ``31/02``, month names,
    one-digit fields and ``+08:00`` offsets are all null. The result does not
    depend on the session time zone.

    ``fields`` is used dozens of times, so it should be a column of its own, not an expression.
    """
    return F.timestamp_seconds(epoch_from_fields(fields))


def local_seconds(instant: Column, zone: str = SITE_ZONE) -> Column:
    """Seconds since 1970-01-01 00:00 of the instant's local date-time in ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; reading the shifted value back as epoch seconds never involves
    the session time zone.
    """
    return F.unix_seconds(F.from_utc_timestamp(instant, zone))


def wall_clock(instant: Column, zone: str = SITE_ZONE) -> Column:
    """The local date-time (TIMESTAMP_NTZ) of an absolute instant in ``zone``."""
    return F.timestamp_add("SECOND", local_seconds(instant, zone), _epoch_ntz())


def local_datetime_text(local: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of local epoch seconds (see :func:`local_seconds`).

    A local date-time (TIMESTAMP_NTZ) is rendered as text without any time
    zone, so this never depends on the session zone.
    """
    return F.timestamp_add("SECOND", local, _epoch_ntz()).cast("string")


def day_of_local(local: Column) -> Column:
    """``yyyy-MM-dd`` of local epoch seconds."""
    return F.substring(local_datetime_text(local), 1, 10)


def time_of_local(local: Column) -> Column:
    """``HH:mm:ss`` of local epoch seconds."""
    return F.substring(local_datetime_text(local), 12, 8)


def site_day(instant: Column, zone: str = SITE_ZONE) -> Column:
    """``yyyy-MM-dd``: the site day of the instant."""
    return day_of_local(local_seconds(instant, zone))


def site_time(instant: Column, zone: str = SITE_ZONE) -> Column:
    """``HH:mm:ss``: the site time of day of the instant."""
    return time_of_local(local_seconds(instant, zone))


def site_datetime(instant: Column, zone: str = SITE_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the instant in the site zone."""
    return local_datetime_text(local_seconds(instant, zone))


def url_text(toks: Column) -> Column:
    """Token 10, the referer URL, with every double quote removed."""
    return F.replace(token(toks, 10), F.lit('"'), F.lit(""))


def url_parts(url: Column) -> Column:
    """``//`` replaced by ``/``, split on ``/``, trailing empty parts dropped.

    ``http://h.example/article/7`` gives ``['http:', 'h.example', 'article', '7']``:
    part 2 is the course type and part 3 the course id, whatever the host.
    """
    single = F.replace(url, F.lit("//"), F.lit("/"))
    return F.split(F.rtrim(single, F.lit("/")), "/", -1)


def ip_octets(ip: Column) -> Column:
    """The four dot-separated groups of an IPv4 address as text, or null unless ``ip`` is
    exactly four groups of 1 to 3 digits (each group's range is checked by :func:`ip_number_from_octets`)."""
    return F.when(ip.rlike(IPV4_SHAPE), F.split(ip, "[.]", -1))


def ip_number_from_octets(octets: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` from the groups of :func:`ip_octets`; null when a group
    exceeds 255."""
    a, b, c, d = [F.get(octets, i).cast("bigint") for i in range(4)]
    in_range = F.greatest(a, b, c, d) <= 255
    return F.when(in_range, a * 16777216 + b * 65536 + c * 256 + d)


def ip_number(ip: Column) -> Column:
    """An IPv4 address as a number, null when it is not an address."""
    return ip_number_from_octets(ip_octets(ip))
