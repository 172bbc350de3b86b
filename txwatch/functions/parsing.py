"""Parsing and normalising expressions for raw transaction text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and all use the ``try_`` forms so that a malformed value
becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T' or space, hh:mm:ss, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

# A plain decimal number, optionally signed, optionally with an exponent.
AMOUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A JSON string with its quotes; possessive, so long strings need no stack.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SPECIAL_AMOUNTS = ("NaN", "Infinity", "+Infinity", "-Infinity")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to an instant; text without an offset is read as UTC.

    Anything else, impossible dates such as 2024-02-30 included, gives null.
    The result does not depend on the session time zone because an explicit
    offset is always present when the text is cast.
    """
    text = _col(c).cast("string")
    with_offset = F.when(text.rlike(_OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), with_offset.try_cast("timestamp"))


def parse_amount(c: Column | str) -> Column:
    """Decimal text, 'NaN' or 'Infinity' to a double; other text to null."""
    text = _col(c).cast("string")
    ok = text.rlike(AMOUNT_PATTERN) | text.isin(*_SPECIAL_AMOUNTS)
    return F.when(ok, text.try_cast("double"))


def normalize_code(c: Column | str) -> Column:
    """Trim leading and trailing spaces (tabs stay) and upper-case."""
    return F.upper(F.trim(_col(c).cast("string")))


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since the epoch, rounded down; time-zone independent."""
    micros = F.unix_micros(_col(c).cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def is_json_object(c: Column | str) -> Column:
    """True when the whole text is one JSON object (not an array, a scalar,
    truncated text, or an object followed by anything but white space).

    Spark's JSON functions stop at the end of the first value and accept
    single quotes.  So the text must also be the only element of an array and
    the first of two in another, which no text with something behind its
    object can be at once, and no single quote may stand outside its strings.
    """
    text = _col(c)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    first = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    outside = F.regexp_replace(text, JSON_STRING, "")
    whole = F.json_object_keys(text).isNotNull() & alone & first & ~outside.contains("'")
    return F.coalesce(whole, F.lit(False))


def quote_json_numbers(c: Column | str) -> Column:
    """JSON text with every number that is a field's value turned into a
    string of the same characters, so that parsing keeps ``125.40`` as written.

    Strings are matched whole, so digits inside them stay as they are.
    """
    field_with_number = r'((")[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)'
    return F.regexp_replace(_col(c), f"{field_with_number}|({JSON_STRING})", "$1$2$3$2$4")


def mark_json_text(c: Column | str) -> Column:
    """JSON text in which the value of every field that is a string or a number
    becomes a string led by a colon.

    Parsed as text, such values can then be told from objects, arrays and the
    words true and false.
    """
    content = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
    text_or_number = r'((")%s"\s*+(:)\s*+)(?:"(%s)"|(-?[0-9][0-9.eE+-]*+))' % (content, content)
    return F.regexp_replace(_col(c), f"{text_or_number}|({JSON_STRING})", "$1$2$3$4$5$2$6")


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(c).cast("timestamp")) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)
