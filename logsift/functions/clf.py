"""Column expressions over raw Common Log Format lines.

Every function here takes and returns a ``Column`` built only from Spark
built-ins, so parsing stays inside whole-stage code generation and never
leaves the JVM.  Nothing here raises on dirty input: ANSI-safe ``try_``
variants and explicit guards turn unparsable pieces into nulls, and the
validity rules below decide what counts as a well-formed line.

A regular line looks like::

    host ident user [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD url PROTOCOL" status bytes

The pieces are located as follows:

* the stamp lies between the first ``[`` and the first ``]``;
* the request lies between the first two ``"`` after that ``]``;
* the status token starts two characters after the *last* ``"`` and runs
  to the next space, so an embedded quote truncates the URL but leaves the
  status intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layout written by the servers: day, English month abbreviation,
# year, wall-clock time and a numeric UTC offset.
STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# Exact shape a stamp must have before it is parsed (the month is matched
# case-insensitively by the parser).
STAMP_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"

# Rejection reasons, in the order the checks apply.
NO_TIMESTAMP = "no_timestamp"
NO_REQUEST = "no_request"
BAD_TIMESTAMP = "bad_timestamp"
NO_STATUS = "no_status"
REASONS = (NO_TIMESTAMP, NO_REQUEST, BAD_TIMESTAMP, NO_STATUS)

# Method written when the request line carries no recognisable verb.
NO_METHOD = "NONE"

# Lines that are well formed at first sight, in one pass over the text.  Stamps on
# 29 February and offsets of 18 hours are left to the checks one by one.
_DAY = (
    "(?:(?:0[1-9]|1[0-9]|2[0-8])/(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
    "|(?:29|30)/(?:jan|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"
    "|31/(?:jan|mar|may|jul|aug|oct|dec))"
)
_TIME = "(?!0000)[0-9]{4}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-](?:0[0-9]|1[0-7])[0-5][0-9]"
WELL_FORMED = rf"""(?si)\A[^\[\]]*+\[{_DAY}/{_TIME}\][^"]*+"(?:[^"]*+")++[^"][^" ]*+ [^"]*+\z"""

# The stamp of a line, the request after it, the status token and the size.  Filters on fields repeat these pieces
# many times in the code that Spark generates, which the JVM compiles only while it is small: hence one
# expression for each.
STAMP = r"\A[^\[\]]*+\[([^\]]*+)\]"
REQUEST = r'''\A[^\[\]]*+\[[^\]]*+\][^"]*+"([^"]*+)"'''
CODE = r'''"[^"]([^" ]*+) [^"]*+\z'''
SIZE = r'''"[^"][^" ]*+ ([0-9]++)[\t\n\x0B\f\r]*+(?: [^"]*+)?\z'''


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _piece(value: Column | str, pattern: str) -> Column:
    """What the pattern's group matches in the line; null without a match."""
    return F.get(F.regexp_extract_all(_col(value), F.lit(pattern), F.lit(1)), 0)


# --- stamp ---------------------------------------------------------------

def open_bracket(value: Column | str) -> Column:
    return F.instr(_col(value), "[")


def has_stamp(value: Column | str) -> Column:
    """True when a ``[`` exists, nothing bracket-like precedes it, and a ``]`` follows."""
    return _col(value).rlike(STAMP)


def stamp(value: Column | str) -> Column:
    """Text between the first ``[`` and the first ``]`` (null when absent)."""
    return _piece(value, STAMP)


def stamp_instant(value: Column | str) -> Column:
    """The stamp read as an instant with its own offset; null if not a real time."""
    s = stamp(value)
    return F.when(
        s.rlike(STAMP_SHAPE), F.try_to_timestamp(s, F.lit(STAMP_FORMAT))
    )


# English month abbreviations in calendar order, three letters each.
MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"


def local_date(value: Column | str) -> Column:
    """Calendar day written in the stamp, never shifted to UTC or the session zone.

    Meant for lines already known valid: the day is assembled from the
    stamp's digits and month name without parsing the time again.
    """
    s = stamp(value)
    month = (F.position(F.upper(s.substr(4, 3)), F.lit(MONTHS)) + 2) / 3
    return F.try_make_timestamp_ntz(
        s.substr(8, 4).try_cast("int"),
        month.cast("int"),
        s.substr(1, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    ).cast("date")


def local_hour(value: Column | str) -> Column:
    """Hour of day as written in the stamp (0-23), for lines already known valid."""
    return stamp(value).substr(13, 2).try_cast("int")


def utc_date(instant: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / 86400).cast("int"))


def truncate_seconds(instant: Column | str, seconds: int) -> Column:
    """Instant truncated to a whole multiple of ``seconds`` since the epoch (UTC)."""
    secs = F.unix_seconds(_col(instant))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


# --- request ---------------------------------------------------------------

def has_request(value: Column | str) -> Column:
    """True when there is a stamp and two ``"`` follow the first ``]``."""
    return _col(value).rlike(REQUEST)


def request(value: Column | str) -> Column:
    """Text between the first two ``"`` after the first ``]``."""
    return _piece(value, REQUEST)


def request_tokens(req: Column | str) -> Column:
    """Request split on single spaces with trailing empty tokens dropped."""
    return F.split(F.rtrim(_col(req)), " ")


def _method_url(req: Column | str) -> tuple[Column, Column]:
    r = _col(req)
    t0, t1 = F.substring_index(r, " ", 1), F.get(request_tokens(r), 1)
    filled = r.rlike(r"\A\z|[^ ]")  # not just spaces
    two, three = r.rlike(" [^ ]"), r.rlike("(?s) .* [^ ]")  # tokens at least
    verb_first = three | (two & (t0 == F.upper(t0)))
    method = F.when(filled, F.when(verb_first, t0).otherwise(F.lit(NO_METHOD)))
    url = F.when(filled, F.when(verb_first, t1).otherwise(t0))
    return method, url


def method(req: Column | str) -> Column:
    """Request verb, ``NONE`` when there is none, null for an all-space request."""
    return _method_url(req)[0]


def url(req: Column | str) -> Column:
    """Request target verbatim (not decoded); null exactly when method is null."""
    return _method_url(req)[1]


# --- status and bytes ------------------------------------------------------

def has_status(value: Column | str) -> Column:
    """True when, after the last ``"``, one character, a token and a space follow."""
    return _col(value).rlike(CODE)


def code(value: Column | str) -> Column:
    """Status token as written (may be ``-``, empty or junk)."""
    return _piece(value, CODE)


def status(code_col: Column | str) -> Column:
    """Status token as a whole number; null for anything else."""
    c = _col(code_col)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def bytes_sent(value: Column | str) -> Column:
    """Response size: the token after the status, trailing white space removed.

    Only a run of ASCII digits is a size; ``-`` and anything else give null.
    """
    return _piece(value, SIZE).try_cast("bigint")


def host(value: Column | str) -> Column:
    """Client host: the raw line's text before its first space."""
    return F.substring_index(_col(value), " ", 1)


# --- validation ------------------------------------------------------------

def rejection_reason(value: Column | str) -> Column:
    """First failing check of a raw line, or null when the line is well formed."""
    v = _col(value)
    return (
        F.when(v.rlike(WELL_FORMED), F.lit(None).cast("string"))
        .when(~has_stamp(v), F.lit(NO_TIMESTAMP))
        .when(~has_request(v), F.lit(NO_REQUEST))
        .when(stamp_instant(v).isNull(), F.lit(BAD_TIMESTAMP))
        .when(~has_status(v), F.lit(NO_STATUS))
    )


# --- status predicates -----------------------------------------------------

def status_between(status_col: Column | str, low: int, high: int) -> Column:
    """``low <= status < high``; null statuses never match."""
    s = _col(status_col)
    return s.isNotNull() & (s >= low) & (s < high)


def is_error(status_col: Column | str = "status") -> Column:
    """Client or server error (4xx or 5xx)."""
    return status_between(status_col, 400, 600)


def is_client_error(status_col: Column | str = "status") -> Column:
    return status_between(status_col, 400, 500)


def is_server_error(status_col: Column | str = "status") -> Column:
    return status_between(status_col, 500, 600)


def status_class(status_col: Column | str = "status") -> Column:
    """``1xx`` to ``5xx`` for 100-599, ``other`` for null or anything outside."""
    s = _col(status_col)
    return F.when(
        status_between(s, 100, 600), F.concat((s / 100).cast("int").cast("string"), F.lit("xx"))
    ).otherwise(F.lit("other"))


def month_of(date_col: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(date_col), "yyyy-MM")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, 0 when none."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")
