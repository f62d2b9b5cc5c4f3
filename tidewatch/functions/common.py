"""Column expressions for times, numbers, text, URLs and log payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ERROR_SEVERITIES",
    "STATUS_ORDER",
    "as_of_ts",
    "strip_ws",
    "parse_event_time",
    "parse_measure",
    "parse_seconds",
    "age_micros",
    "classify_age",
    "worse_status",
    "status_rank",
    "status_of_rank",
    "endpoint_template",
    "log_message",
    "log_line",
    "is_error_severity",
    "headline",
    "short_description",
    "has_error_word",
    "sha256_hex",
    "utc_day",
    "hour_floor",
    "fold_case",
]

#: Severities counted as "ERROR or worse".
ERROR_SEVERITIES = ["ERROR", "CRITICAL", "ALERT", "EMERGENCY"]

#: Verdict order, best first.
STATUS_ORDER = ["ok", "warn", "fail"]

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Words that mark a line as a failure, used to pick error headlines.
STRONG_FAILURE_WORDS = r"can't|cannot|unable|refused|denied|timed out|failed|unreachable"
ERROR_WORDS = r"can't|cannot|unable|failed|refused|denied|timed out|timeout|exception|error|invalid"

# Line breaks recognised when a message is split into lines.
_LINE_BREAKS = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"


def as_of_ts(as_of) -> Column:
    """The evaluation time as a timestamp literal (text is read in the session zone, UTC)."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("timestamp")


#: Characters trimmed as white space: the ASCII controls and Unicode spaces that count as space in text.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
              "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col) -> Column:
    """Trim leading and trailing white space, tabs and Unicode spaces included
    (plain ``trim`` only removes spaces)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def parse_event_time(col) -> Column:
    """Best-effort business time from text.

    Accepts, after trimming: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS``, day-first
    ``DD/MM/YYYY`` and 9 to 11 digit Unix epoch seconds; everything else,
    impossible calendar dates included, gives NULL.  Temporal columns pass through.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = strip_ws(c.cast("string"))
    return (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp(s, F.lit("dd/MM/yyyy")))
        .when(s.rlike(r"^\d{9,11}$"), F.timestamp_seconds(s.cast("long")))
    )


def parse_measure(col) -> Column:
    """Plain decimal text (optional sign, digits, optional fraction) to double, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    s = strip_ws(c.cast("string"))
    return F.when(s.rlike(r"^[+-]?\d+(\.\d+)?$"), s.try_cast("double"))


def parse_seconds(col) -> Column:
    """Latency text such as ``0.123s`` to seconds; empty or malformed text gives 0.0."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(strip_ws(c), "s+$", "")
    return F.coalesce(
        F.when(s.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double")),
        F.lit(0.0),
    )


def age_micros(as_of, ts) -> Column:
    """``as_of - ts`` in microseconds (negative for future times)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(as_of_ts(as_of)) - F.unix_micros(t)


def classify_age(age_us: Column, tolerance_weeks, floor_days) -> Column:
    """Freshness of an age: ``limit = max(tolerance, floor)``; within it fresh,
    within three limits stale, else dead.  A NULL age is dead, a negative one fresh.

    Returns ``struct(freshness, status)`` with status ok/warn/fail.
    """
    tol = tolerance_weeks if isinstance(tolerance_weeks, Column) else F.lit(float(tolerance_weeks))
    floor = floor_days if isinstance(floor_days, Column) else F.lit(float(floor_days))
    limit = F.greatest(tol * 7.0 * MICROS_PER_DAY, floor * float(MICROS_PER_DAY))
    freshness = (
        F.when(age_us.isNull(), "dead")
        .when(age_us <= limit, "fresh")
        .when(age_us <= limit * 3.0, "stale")
        .otherwise("dead")
    )
    status = F.when(freshness == "fresh", "ok").when(freshness == "stale", "warn").otherwise("fail")
    return F.struct(freshness.alias("freshness"), status.alias("status"))


def status_rank(col) -> Column:
    """ok=0, warn=1, fail=2 (anything else NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "ok", 0).when(c == "warn", 1).when(c == "fail", 2)


def worse_status(*cols) -> Column:
    """The worst of several ok/warn/fail columns, ignoring NULLs."""
    ranks = [status_rank(c) for c in cols]
    worst = F.greatest(*ranks) if len(ranks) > 1 else ranks[0]
    return status_of_rank(worst)


def status_of_rank(rank: Column) -> Column:
    """0, 1, 2 back to ok, warn, fail (NULL stays NULL)."""
    return F.when(rank == 0, "ok").when(rank == 1, "warn").when(rank == 2, "fail")


def endpoint_template(url) -> Column:
    """URL to endpoint template: the path (scheme, host, query and fragment dropped,
    empty path as ``/``) with UUID, all-digit and 20+ alphanumeric segments as ``{id}``."""
    u = F.col(url) if isinstance(url, str) else url
    path = F.regexp_extract(u, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    path = F.when(path == "", F.lit("/")).otherwise(path)
    id_segment = r"^([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9]+|[0-9a-zA-Z]{20,})$"
    segments = F.transform(
        F.split(path, "/", -1), lambda s: F.when(s.rlike(id_segment), F.lit("{id}")).otherwise(s)
    )
    return F.when(u.isNotNull(), F.array_join(segments, "/"))


def log_message(payload) -> Column:
    """Readable message of a payload: ``message``, ``msg`` or ``status.message`` of a
    JSON object (first non-empty), else the payload text; NULL is ''."""
    p = F.col(payload) if isinstance(payload, str) else payload

    def field(path):
        v = F.get_json_object(p, path)
        return F.when(v != "", v)

    return F.coalesce(field("$.message"), field("$.msg"), field("$.status.message"), p, F.lit(""))


def log_line(payload, http_request) -> Column:
    """One display line per log entry; requests get a method, URL, status and latency prefix."""
    req = F.col(http_request) if isinstance(http_request, str) else http_request
    msg = log_message(payload)

    def part(name):
        return F.coalesce(req.getField(name).cast("string"), F.lit(""))

    with_request = strip_ws(
        F.concat(part("method"), F.lit(" "), part("url"), F.lit(" → "), part("status"),
                 F.lit(" ("), part("latency"), F.lit(") "), msg)
    )
    line = F.when(req.isNotNull(), with_request).otherwise(msg)
    return F.substring(line, 1, 4000)


def is_error_severity(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.upper(c).isin(*ERROR_SEVERITIES), F.lit(False))


def _lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, _LINE_BREAKS, -1), strip_ws), lambda s: F.length(s) > 0)


def headline(text) -> Column:
    """The most telling line of an error text: the first line over 20 characters with
    a strong failure word, else with any error word, else the last line, else ''."""
    t = F.col(text) if isinstance(text, str) else text
    lines = _lines(F.coalesce(t, F.lit("")))
    strong = F.filter(lines, lambda s: s.rlike("(?i)(" + STRONG_FAILURE_WORDS + ")") & (F.length(s) > 20))
    weak = F.filter(lines, lambda s: s.rlike("(?i)(" + ERROR_WORDS + ")") & (F.length(s) > 20))
    return F.coalesce(
        F.try_element_at(strong, F.lit(1)),
        F.try_element_at(weak, F.lit(1)),
        F.try_element_at(lines, F.lit(-1)),
        F.lit(""),
    )


def has_error_word(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike("(?i)(" + ERROR_WORDS + ")")


def short_description(text) -> Column:
    """First sentence (up to a '.', '!' or '?' followed by a space), cut to 140 characters."""
    t = F.col(text) if isinstance(text, str) else text
    first = F.regexp_extract(t, r"^(.*?[.!?])(?= )", 1)
    return F.substring(F.when(first != "", first).otherwise(t), 1, 140)


def sha256_hex(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(c, 256)


def utc_day(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def hour_floor(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("hour", c)


def fold_case(col) -> Column:
    """Case-insensitive key of a text value: white space trimmed, then lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(strip_ws(c))
