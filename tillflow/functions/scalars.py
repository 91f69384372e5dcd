"""Scalar column expressions used by the marts.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business codes with their default values.
VALID_STATUS = "1"            # transaction status of a valid sale
SALE_PURPOSES = ("5", "9")    # transaction purposes: sale, order
CASH_METHOD = 1               # payment method id of cash
COMPLIMENT_PROMO = 4          # promo category of a complimentary sale
UNKNOWN_ORDER_TYPE = 99       # order type given to sales without one
LOCAL_OFFSET = "+07:00"       # offset of the tills' wall clock
LOCAL_OFFSET_HOURS = 7
EPOCH = "1970-01-01 00:00:00"


def label_offset(ts: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Render a wall-clock time as text with a fixed offset label, without shifting it."""
    return F.date_format(ts, f"yyyy-MM-dd HH:mm:ss '{offset}'")


def local_to_utc(ts: Column, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Shift a local wall-clock time (UTC+hours) to the UTC wall clock."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(hours))


def instant_to_wall(ts: Column, session_zone: str, zone: str = "UTC") -> Column:
    """Wall clock of an instant in ``zone`` as ``timestamp_ntz``, whatever the session zone."""
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), ts.cast("timestamp_ntz"))


def after_epoch(ts: Column) -> Column:
    """True for wall-clock times after the 1970-01-01 placeholder."""
    return ts > F.lit(EPOCH).cast("timestamp_ntz")


def json_object(text: Column) -> Column:
    """The variant value of text that is one JSON object and nothing else; NULL for any other text.

    The parser stops after the first value, so the text is parsed inside brackets and inside
    braces: whatever follows the object breaks one of the two.  Single quotes, repeated keys
    and truncated text are errors; white space around the object is not.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    value = F.try_variant_get(inside, "$[0]", "variant")
    return F.when(alone.isNotNull() & F.schema_of_variant(value).startswith("OBJECT"), value)


def tax_base_code(json_text: Column, key: str = "tax_base_type") -> Column:
    """Integer code under a top-level JSON key; 1 unless it is a whole number above 0.

    Numbers and quoted digits both count; NULL, empty or malformed text, a
    missing key, 0, negative and fractional values give 1.
    """
    raw = F.try_variant_get(json_object(json_text), f"$.{key}", "string")
    whole = raw.rlike(r"^[0-9]+(\.0+)?$")
    code = F.regexp_extract(raw, r"^([0-9]+)", 1).try_cast("long")
    return F.when(whole & (code > 0), code).otherwise(F.lit(1).cast("long"))


def surrogate_uuid(*key: Column) -> Column:
    """Stable lower-case UUID text (8-4-4-4-12) derived from the key columns."""
    h = F.md5(F.concat_ws("\u0001", *[k.cast("string") for k in key]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def non_empty(text: Column) -> Column:
    """True for text of length above 0 (NULL counts as empty)."""
    return F.coalesce(F.length(text) > 0, F.lit(False))
