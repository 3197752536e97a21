"""Parse raw and staged log lines, tagging each with the first check it fails.

A line is parsed once into its fields plus a ``reason`` column that is null for
valid lines. Valid and rejected rows are then two selections of the same tagged
frame, so together they always account for every input row.

Parsing is written as a chain of projections in which every expensive value
(the token array, the time fields, the URL parts) is computed once and reused.
The parsed fields leave the chain as outputs of a one-row generator (see
:func:`settle`), so filters on them, such as ``reason IS NULL`` or a report's
day, are evaluated on the computed values instead of being pushed below the
chain with the whole parse inlined into the predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse import SITE_ZONE
from coursepulse.functions import logline as L
from coursepulse.schemas import CLEAN_COLUMNS

PARSED_COLUMNS = ["event_time", "url", "courseType", "courseId", "traffic", "ip", "status", "time", "day", "reason"]
"""Columns a parse adds to each line."""


def settle(df: DataFrame, computed: list[str]) -> DataFrame:
    """``df`` with the ``computed`` columns turned into outputs of a one-row generator.

    Filters on a derived column are normally pushed below the projections
    that derive it, with every alias replaced by its full expression; for a
    parse that repeats the token split and time arithmetic many times in each
    predicate. A generator's own outputs are never pushed through, so
    predicates on the settled columns run once, on values computed once. The
    other columns pass through the generator and can still be pruned down to
    the scan.
    """
    passed = [c for c in df.columns if c not in computed]
    return df.select(*passed, F.inline(F.array(F.struct(*computed))))


def _url_fields(df: DataFrame, url: str) -> DataFrame:
    """Add ``_parts``, ``courseType`` and ``courseId`` from the URL column ``url``."""
    with_parts = df.withColumn("_parts", L.url_parts(F.col(url)))
    enough = F.size("_parts") >= 4
    return with_parts.withColumns(
        {
            "courseType": F.when(enough, F.get(F.col("_parts"), 2)),
            "courseId": F.when(enough, L.strict_bigint(F.get(F.col("_parts"), 3))),
        }
    )


def parse_access_lines(log: DataFrame, zone: str = SITE_ZONE, line: str = "line") -> DataFrame:
    """Add the parsed fields of each log line, its event instant and its reject reason.

    Added columns: ``event_time`` (absolute instant of the request), the clean
    columns ``url, courseType, courseId, traffic, ip, time, day``, ``status``
    (token 8, the HTTP status as written) and ``reason``,
    the first failing check among too_few_fields, bad_timestamp, bad_url,
    bad_course_id, bad_traffic (null when the line is valid). Input columns are
    kept, so file and arrival metadata travel with the row.

    The parse runs in three settled stages (tokens, then numbers, then text),
    which also keeps each generated method small enough for the JVM to compile.
    """
    t = F.col("_tokens")
    tokens = log.withColumn("_tokens", L.tokens(F.col(line)))
    fields = settle(
        tokens.withColumns(
            {
                "_n_tokens": F.size(t),
                "_time_fields": L.log_time_fields(L.raw_log_time(t)),
                "url": L.url_text(t),
                "_size": L.token(t, 9),
                "ip": L.token(t, 0),
                "status": L.token(t, 8),
            }
        ).drop("_tokens"),
        ["_n_tokens", "_time_fields", "url", "_size", "ip", "status"],
    )
    numbers = _url_fields(
        fields.withColumns(
            {
                "_epoch": L.epoch_from_fields(F.col("_time_fields")),
                "traffic": L.strict_bigint(F.col("_size")),
            }
        ),
        "url",
    ).withColumn("_enough_parts", F.size("_parts") >= 4).drop("_time_fields", "_size", "_parts")
    numbers = settle(
        numbers, ["_n_tokens", "url", "ip", "status", "_epoch", "traffic", "courseType", "courseId", "_enough_parts"]
    )
    reason = (
        F.when(F.col("_n_tokens") < L.MIN_TOKENS, F.lit(L.TOO_FEW_FIELDS))
        .when(F.col("_epoch").isNull(), F.lit(L.BAD_TIMESTAMP))
        .when(~F.col("_enough_parts"), F.lit(L.BAD_URL))
        .when(F.col("courseId").isNull(), F.lit(L.BAD_COURSE_ID))
        .when(F.col("traffic").isNull(), F.lit(L.BAD_TRAFFIC))
    )
    texts = numbers.withColumns(
        {
            "event_time": F.timestamp_seconds("_epoch"),
            "_local_text": L.local_datetime_text(L.local_seconds(F.timestamp_seconds("_epoch"), zone)),
            "reason": reason,
        }
    )
    parsed = texts.withColumns(
        {"time": F.substring("_local_text", 12, 8), "day": F.substring("_local_text", 1, 10)}
    ).drop("_n_tokens", "_epoch", "_enough_parts", "_local_text")
    return settle(parsed, PARSED_COLUMNS)


def parse_staged_lines(staged: DataFrame, line: str = "line") -> DataFrame:
    """Parse staged ``datetime TAB url TAB size TAB ip`` lines, fields after the fourth ignored.

    Checks, first failure wins: fewer than four fields (too_few_fields), a
    datetime with no space (bad_timestamp), the URL rules of the raw log
    (bad_url, bad_course_id), a size that is not a plain integer (bad_traffic).
    ``day`` and ``time`` are the datetime text before and after its first space;
    the address is kept exactly as written.
    """
    split = staged.withColumn("_fields", F.split(F.regexp_replace(F.col(line), r"\t+\z", ""), "\t", -1))
    f = F.col("_fields")
    fields = split.withColumns(
        {
            "_n_fields": F.size(f),
            "_stamp": F.get(f, 0),
            "url": F.get(f, 1),
            "traffic": L.strict_bigint(F.get(f, 2)),
            "ip": F.get(f, 3),
        }
    )
    parsed = _url_fields(fields.withColumn("_halves", F.split(F.col("_stamp"), " ", 2)), "url")
    reason = (
        F.when(F.col("_n_fields") < 4, F.lit(L.TOO_FEW_FIELDS))
        .when(~F.col("_stamp").contains(" "), F.lit(L.BAD_TIMESTAMP))
        .when(F.size("_parts") < 4, F.lit(L.BAD_URL))
        .when(F.col("courseId").isNull(), F.lit(L.BAD_COURSE_ID))
        .when(F.col("traffic").isNull(), F.lit(L.BAD_TRAFFIC))
    )
    typed = parsed.withColumns(
        {
            "time": F.get(F.col("_halves"), 1),
            "day": F.get(F.col("_halves"), 0),
            "reason": reason,
        }
    ).drop("_fields", "_n_fields", "_stamp", "_halves", "_parts")
    return settle(typed, ["url", "courseType", "courseId", "traffic", "ip", "time", "day", "reason"])


def valid(parsed: DataFrame) -> DataFrame:
    """Rows that passed every check."""
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows that failed a check, with their ``reason``."""
    return parsed.where(F.col("reason").isNotNull())


def clean_columns(df: DataFrame) -> DataFrame:
    """The eight clean-log columns in their fixed order."""
    return df.select(*CLEAN_COLUMNS)


def staged_fields(log: DataFrame, zone: str = SITE_ZONE) -> DataFrame:
    """First pass of the two-step ingest: the staged text fields of each raw line.

    Adds ``datetime`` (site time, ``yyyy-MM-dd HH:mm:ss``), ``url`` (quotes
    removed), ``traffic`` and ``ip`` as text, and ``stage_reason``:
    too_few_fields or bad_timestamp for lines this pass rejects, else null.
    URL and size problems are left for the second pass.

    As in :func:`parse_access_lines`, the tokens are settled before the time is worked out.
    """
    t = F.col("_tokens")
    tokens = log.withColumn("_tokens", L.tokens(F.col("line"))).withColumn("_raw_time", L.raw_log_time(t))
    fields = settle(
        tokens.withColumns(
            {
                "_n_tokens": F.size(t),
                "_time_fields": L.log_time_fields(F.col("_raw_time")),
                "url": L.url_text(t),
                "traffic": L.token(t, 9),
                "ip": L.token(t, 0),
            }
        ).drop("_tokens", "_raw_time"),
        ["_n_tokens", "_time_fields", "url", "traffic", "ip"],
    ).withColumn("_epoch", L.epoch_from_fields(F.col("_time_fields")))
    reason = F.when(F.col("_n_tokens") < L.MIN_TOKENS, F.lit(L.TOO_FEW_FIELDS)).when(
        F.col("_epoch").isNull(), F.lit(L.BAD_TIMESTAMP)
    )
    staged = fields.withColumns(
        {
            "datetime": L.site_datetime(F.timestamp_seconds("_epoch"), zone),
            "stage_reason": reason,
        }
    ).drop("_n_tokens", "_time_fields", "_epoch")
    return settle(staged, ["datetime", "url", "traffic", "ip", "stage_reason"])


def staged_text(fields: DataFrame) -> DataFrame:
    """The four staged fields joined by tabs, one ``value`` per line."""
    return fields.select(F.concat_ws("\t", "datetime", "url", "traffic", "ip").alias("value"))
