"""Delay extraction from the JSON text of a stop-time event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^-?[0-9]+\z"


def event_object(name: str) -> Column:
    """JSON text of member ``name`` of a parsed record (``rec``) when it is a JSON object, else NULL.

    The record's fields are declared as text in ``from_json``: objects arrive
    as their compact JSON text, scalars as their value and JSON null as NULL.
    Text that itself begins with a brace looks like an object.  Only where
    ``value`` holds such text anywhere is the member's type looked up; all
    other records pay two short searches.
    """
    member = F.col(f"rec.{name}")
    text_with_brace = F.col("value").contains('"{') | F.col("value").contains(r'"\u007')
    member_type = F.expr(f"schema_of_variant(variant_get(try_parse_json(value), '$.{name}'))")
    return F.when(member.startswith("{") & (~text_with_brace | member_type.startswith("OBJECT")), member)


def event_delay(event_json: Column, missing_default: int | None = 0) -> Column:
    """Integer delay of one stop-time event.

    * no event (NULL)                         -> NULL
    * event without ``delay``, or delay null  -> ``missing_default`` (0)
    * a JSON integer, or a string holding one,
      within the 32-bit range                 -> that integer
    * anything else (fraction, text, object,
      out of range)                           -> NULL
    """
    return delay_from_text(event_json, delay_text(event_json), missing_default)


# The raw token after a top-level "delay" key in compact JSON: a string
# literal (with escapes) or everything up to the next comma or closing brace.
_DELAY_TOKEN = r'"delay":("(?:[^"\\]|\\.)*"|[^,}]*)'


def delay_text(event_json: Column) -> Column:
    """Raw JSON text of the event's top-level ``delay`` member.

    ``event_json`` is the compact JSON text Spark produces for an object
    field declared as text (no whitespace).  For objects without nested
    objects -- every stop-time event -- one regular expression finds the
    top-level member; a key inside a string cannot match because its quotes
    are escaped there.  Objects with nested objects take the JSON-path
    reader.  Returns '' when the key is absent, 'null' for JSON null and the
    quoted literal for strings.
    """
    nested = F.locate("{", event_json, 2) > 0
    path_value = F.get_json_object(event_json, "$.delay")
    path_token = F.when(path_value.isNull(), F.lit("")).otherwise(
        F.when(path_value.rlike(_INTEGER_TEXT), path_value).otherwise(F.lit("?")))
    return F.when(nested, path_token).otherwise(F.regexp_extract(event_json, _DELAY_TOKEN, 1))


def delay_from_text(event_json: Column, raw: Column, missing_default: int | None = 0) -> Column:
    """``event_delay`` given the raw delay token already extracted.

    Keeping the extraction in its own column lets the planner evaluate it
    once per event instead of once per branch.
    """
    default = F.lit(missing_default).cast("int")
    # Unquoted tokens are compact JSON literals (no whitespace), so a checked
    # cast accepts exactly the 32-bit integers and rejects fractions, other
    # literals and arrays.  Quoted tokens must hold an integer as plain text.
    quoted_int = F.regexp_extract(raw, r'^"(-?[0-9]+)"\z', 1)
    return (F.when(event_json.isNull(), F.lit(None).cast("int"))
            .when((raw == "") | (raw == "null"), default)
            .when(raw.startswith('"'), F.nullif(quoted_int, F.lit("")).try_cast("int"))
            .otherwise(raw.try_cast("int")))


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer mean, truncated toward zero, as double; NULL when count is 0.

    Spark's integral division (``div``) truncates toward zero, which is the
    integer average of an engine that keeps the input type: 10 and 21 give
    15.0, -3 and -4 give -3.0.
    """
    return F.when(count > 0, F.call_function("div", total, count)).cast("double")
