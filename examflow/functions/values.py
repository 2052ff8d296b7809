"""Value coercion and key expressions for payload fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TRUE_TEXT = ("true", "1")
FALSE_TEXT = ("false", "0")


def coerce_bool(text: Column) -> Column:
    """true/false, 1/0 or those words in any case; anything else is null."""
    low = F.lower(text)
    return F.when(low.isin(*TRUE_TEXT), F.lit(True)).when(low.isin(*FALSE_TEXT), F.lit(False))


def present(text: Column) -> Column:
    """True when a text id is neither null nor the empty string."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """True when a text id is null or the empty string."""
    return text.isNull() | (text == "")


def session_key(session_id: Column, test_id: Column, student_id: Column) -> Column:
    """The session id, or 'test:{test_id}_student:{student_id}' when it is null or empty.

    A null part is written as None, so events of one student on one test without a
    session id share one key instead of joining a single null session.
    """
    def part(c: Column) -> Column:
        return F.coalesce(c, F.lit("None"))

    fallback = F.concat(F.lit("test:"), part(test_id), F.lit("_student:"), part(student_id))
    return F.when(present(session_id), session_id).otherwise(fallback)


def text_error_kind(payload: Column) -> Column:
    """Short kind of a store failure: the text before the first colon, backslash or
    line break, trimmed of spaces; 'unknown' when the payload is null or that part is empty."""
    head = F.regexp_extract(payload, r"^([^:\\\r\n]*)", 1)
    kind = F.trim(head)
    return F.when(payload.isNull() | (kind == ""), F.lit("unknown")).otherwise(kind)


def spread_key(key: Column, usable: Column, spread: Column) -> tuple[Column, Column]:
    """Join key and flag for a left join whose key may be null or unusable.

    Usable rows keep their key with flag false. Other rows get ``spread`` (a
    per-row value such as an event id) as key and flag true; the other side of the
    join always has flag false, so they never match, and as their keys differ they
    spread over all partitions instead of collecting in the partition of one null
    key. One pass, no branch of the input.
    """
    ok = F.coalesce(usable, F.lit(False))
    return F.when(ok, key).otherwise(spread), ~ok
