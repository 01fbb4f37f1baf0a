"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenflow.functions.constants import CREDENTIAL_PARAMETERS

MICROS_PER_DAY = 86_400_000_000

# A full ISO-8601 instant once a trailing 'Z' is present: date, 'T', time with
# seconds, optional fraction of up to nine digits.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"


def iso_instant(text: Column) -> Column:
    """Parse provider time text as a UTC instant.

    A 'Z' is appended unless the text already ends in 'z' or 'Z'; the result must
    then be a complete ISO instant, else null.  As in ISO-8601 parsers, the 'T'
    and 'Z' letters may be lower case.  Invalid calendar dates are null.
    Fractions beyond microseconds are truncated.
    """
    with_zone = F.upper(F.when(text.rlike("[zZ]$"), text).otherwise(F.concat(text, F.lit("Z"))))
    return F.when(with_zone.rlike(_ISO_INSTANT), with_zone.try_cast("timestamp"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed whole days from start to end, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    whole = micros - micros % F.lit(MICROS_PER_DAY)
    return (whole / F.lit(MICROS_PER_DAY)).cast("long")


def json_doc(text: Column) -> Column:
    """Parse JSON text once into a variant; null when it is not valid JSON."""
    return F.try_parse_json(text)


def is_json_object(text: Column, doc: Column) -> Column:
    """True when ``text`` parses and its top level is an object."""
    return doc.isNotNull() & text.rlike(r"^[ \t\r\n]*\{")


def json_path(doc: Column, path: str, type_ddl: str) -> Column:
    """Typed read of one path; a missing or wrongly typed value is null."""
    return F.try_variant_get(doc, path, type_ddl)


def json_type_of(doc: Column, path: str) -> Column:
    """JSON type name at a path (STRING, BIGINT, OBJECT<..>, NULL...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def json_string(doc: Column, path: str) -> Column:
    """The value at ``path`` only if it is a JSON string."""
    return F.when(json_type_of(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def strip_credentials(url: Column) -> Column:
    """Remove query parameters that carry credentials, keeping the others in order."""
    names = "|".join(CREDENTIAL_PARAMETERS)
    # Drop "name=value" pairs and bare names wherever they sit in the query
    # string, then tidy the separators left behind.
    cleaned = F.regexp_replace(url, rf"(?i)([?&])(?:{names})(?:=[^&#]*)?(?=[&#]|$)", "$1")
    cleaned = F.regexp_replace(cleaned, r"&{2,}", "&")
    cleaned = F.regexp_replace(cleaned, r"\?&", "?")
    cleaned = F.regexp_replace(cleaned, r"[?&](#|$)", "$1")
    return cleaned


def ledger_key(hash_col: Column, tx_offset: Column, log_offset: Column) -> Column:
    """``hash-transactionOffset-logOffset``; null if any part is null."""
    return F.concat(
        hash_col, F.lit("-"), tx_offset.cast("string"), F.lit("-"), log_offset.cast("string")
    )


def instant(value) -> Column:
    """A timestamp literal read as UTC whatever the session time zone.

    Accepts a ``datetime`` (naive means UTC) or ISO text with or without a zone.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        value = value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    text = str(value).strip().replace(" ", "T", 1)
    if not (text.endswith("Z") or text.endswith("z") or "+" in text[10:] or "-" in text[10:]):
        text += "Z"
    return F.lit(text).try_cast("timestamp")


_JSON_KINDS = {
    "string": ["STRING"],
    "int": ["BIGINT", "INT", "SMALLINT", "TINYINT"],
    "bigint": ["BIGINT", "INT", "SMALLINT", "TINYINT"],
    "boolean": ["BOOLEAN"],
}


def json_value(doc: Column, path: str, kind: str) -> Column:
    """Strictly typed read: the value at ``path`` only if its JSON type is
    ``kind`` (string, int, bigint or boolean); otherwise null."""
    found = json_type_of(doc, path)
    return F.when(found.isin(*_JSON_KINDS[kind]), F.try_variant_get(doc, path, kind))


def json_is_object(doc: Column, path: str) -> Column:
    return F.coalesce(json_type_of(doc, path).startswith("OBJECT"), F.lit(False))
