"""ISO 8601 timestamp formatting and parsing, and XML string sanitization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    regexp_replace,
    substring,
    transform,
    when,
)

_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
_FORBIDDEN_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2024-03-05T17:04:09.250Z."""
    return date_format(timestamp, _ISO_FORMAT)


def parse_iso_seconds(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncating it to whole seconds.

    Returns null unless the text is a valid timestamp in the exact `format_iso_timestamp` format.
    """
    return when(text.rlike(_ISO_PATTERN), substring(text, 1, 19).try_cast("timestamp"))


def xml_safe(text: Column | str) -> Column:
    """Replace characters that are invalid in XML 1.0, even when escaped, with U+FFFD."""
    return regexp_replace(text, _FORBIDDEN_IN_XML, "\N{REPLACEMENT CHARACTER}")


def sanitize_xml_fields(array: Column | str, *field_names: str) -> Column:
    """Apply `xml_safe` to the named fields of each struct in an array."""

    def sanitize_entry(entry: Column) -> Column:
        sanitized = entry
        for name in field_names:
            sanitized = sanitized.withField(name, xml_safe(entry[name]))
        return sanitized

    return transform(array, sanitize_entry)
