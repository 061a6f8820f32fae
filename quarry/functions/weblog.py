"""Common Log Format parsing with built-in expressions, one regular-expression pass per line.

A line is ``host ident user [dd/Mon/yyyy:HH:mm:ss zone] "request" status size``. The
accepted shape is fixed by a pattern (strict or lenient); a line is accepted when a prefix
matches, the first 20 characters of the bracketed time are a real ``dd/Mon/yyyy:HH:mm:ss``
clock time (its zone is dropped) and the size is ``-`` (read as 0) or digits.

All captured groups come out of a single ``regexp_replace`` that rewrites the line into
a mark and its groups separated by spaces (no group can contain whitespace), so each line
is scanned by the pattern once instead of once per field.
The work is staged over three projections; Catalyst keeps them apart because each stage
reuses an expensive result of the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEAD = r"^(\S+) (\S+) (\S+) \["
_TIME = r"[\w:/]+\s[+-]\d{4}"
_TIME_SPLIT = r"([\w:/]+)\s([+-]\d{4})"
_STRICT_REQUEST = r'\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'
_LENIENT_REQUEST = r'\] "(\S+)\s+(\S+)(?:\s.*?)??(?:\s+(HTTP/\S+))?\s*" (\d{3}) (\S+)'

# Strict pattern: the request is exactly "method endpoint[ protocol]".
STRICT_PATTERN = _HEAD + "(" + _TIME + ")" + _STRICT_REQUEST
# Lenient pattern: extra words or spaces in the request are tolerated and the protocol,
# when present, is still recovered; a bare method or "-" is rejected.
LENIENT_PATTERN = _HEAD + "(" + _TIME + ")" + _LENIENT_REQUEST

# The same patterns with the time split into clock and zone groups and the rest of the
# line consumed, for capturing every group in one replacement.
_CAPTURE = {
    STRICT_PATTERN: _HEAD + _TIME_SPLIT + _STRICT_REQUEST + "(?s:.*)",
    LENIENT_PATTERN: _HEAD + _TIME_SPLIT + _LENIENT_REQUEST + "(?s:.*)",
}
_GROUPS = " ".join(f"${i}" for i in range(1, 11))
_MARK = "\u0000"

# English month abbreviations, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
CLOCK_PATTERN = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:[0-5]\d\z"

FIELDS = [
    "host",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
]


def clock_time(text: Column) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss`` as a zone-less timestamp; null unless it is a real time."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 4, 3))
    return F.when(
        text.rlike(CLOCK_PATTERN) & (month > 0),
        F.try_make_timestamp_ntz(
            F.substring(text, 8, 4).try_cast("int"),
            month.try_cast("int"),
            F.substring(text, 1, 2).try_cast("int"),
            F.substring(text, 13, 2).try_cast("int"),
            F.substring(text, 16, 2).try_cast("int"),
            F.substring(text, 19, 2).try_cast("int"),
        ),
    )


def event_instant(date_time: Column, zone: Column) -> Column:
    """The instant of a line's clock time in its ``+hhmm`` zone (a zone-aware timestamp).

    The offset is subtracted as minutes, so any four digits work, also those no real zone has.
    """
    minutes = F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 4, 2).cast("int")
    ahead = F.when(F.substring(zone, 1, 1) == "-", -minutes).otherwise(minutes)
    d = date_time
    clock = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.hour(d), F.minute(d), F.second(d), F.lit("UTC"))
    return F.timestamp_add("MINUTE", -ahead, clock)


def utc_clock(instant: Column) -> Column:
    """An instant as a zone-less timestamp on the UTC clock, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def parse_log(
    df: DataFrame,
    pattern: str = LENIENT_PATTERN,
    keep: tuple[str, ...] = ("line_id", "line"),
    line: str = "line",
    zone: bool = False,
) -> DataFrame:
    """Add ``parsed`` and the nine typed fields (null unless parsed) to each row of ``df``.

    With ``zone`` the ``+hhmm`` offset of the time is kept as ``zone`` too.
    """
    raw = F.col(line)
    # A matching line is rewritten to a NUL mark followed by its groups; any other line
    # comes back unchanged. The mark tells the two apart, except for the rare line that
    # itself starts with NUL, which is tested with the pattern directly.
    rewritten = F.regexp_replace(raw, _CAPTURE[pattern], _MARK + _GROUPS)
    staged = df.select(*keep, raw.alias("_line"), rewritten.alias("_r")).select(
        *keep,
        F.when(F.substring("_line", 1, 1) == _MARK, F.col("_line").rlike(pattern))
        .otherwise(F.substring("_r", 1, 1) == _MARK)
        .alias("_m"),
        F.split(F.substring("_r", 2, 1 << 30), " ", -1).alias("_g"),
    )
    g = F.col("_g")
    size_text = F.get(g, 9)
    stage = [
        F.col("_m"),
        F.get(g, 0).alias("_host"),
        F.get(g, 1).alias("_ident"),
        F.get(g, 2).alias("_user"),
        clock_time(F.substring(F.get(g, 3), 1, 20)).alias("_stamp"),
        F.get(g, 4).alias("_zone"),
        F.get(g, 5).alias("_method"),
        F.get(g, 6).alias("_endpoint"),
        F.get(g, 7).alias("_protocol"),
        F.get(g, 8).try_cast("int").alias("_code"),
        F.when(size_text == "-", F.lit(0).cast("bigint"))
        .when(size_text.rlike(r"^\d+$"), size_text.try_cast("bigint"))
        .alias("_size"),
    ]
    # The typed groups leave through a one-element generator. A later filter on the parsed
    # result is then pushed down only to this point, where it reads finished columns,
    # instead of into the scan with the regular expressions inlined (and run again) in its
    # condition. Columns a query does not use are still pruned above it.
    fields = staged.select(*keep, F.inline(F.array(F.struct(*stage))))
    ok = F.coalesce(F.col("_m") & F.col("_stamp").isNotNull() & F.col("_size").isNotNull(), F.lit(False))
    values = {
        "host": "_host",
        "client_identd": "_ident",
        "user_id": "_user",
        "date_time": "_stamp",
        "method": "_method",
        "endpoint": "_endpoint",
        "protocol": "_protocol",
        "response_code": "_code",
        "content_size": "_size",
    }
    out = [*keep, ok.alias("parsed")] + [F.when(ok, F.col(values[f])).alias(f) for f in FIELDS]
    if zone:
        out.append(F.when(ok, F.col("_zone")).alias("zone"))
    return fields.select(*out)
