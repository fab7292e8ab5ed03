"""Text expressions for titles, names and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlake.functions.values import ColumnOrName, as_column, null_if_empty


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using the Unicode collation, as plain `lower` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC with Spark's bundled ICU library. ASCII text skips the call."""
    text_col = as_column(text)
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text_col, F.lit(False)
    )
    return F.when(F.octet_length(text_col) > F.length(text_col), normalized).otherwise(
        text_col
    )


def normalize_title(text: ColumnOrName) -> Column:
    """Normalize a title's Unicode form, case and whitespace, preserving accents."""
    return F.trim(F.regexp_replace(lower_case(normalize_nfc(text)), r"[ \t\r\n]+", " "))


def platform(user_agent: ColumnOrName) -> Column:
    """Extract the first token in a user agent's first parentheses, defaulting to 'unknown'."""
    token = F.trim(F.regexp_extract(user_agent, r"^[^(]*+\(([^;)]*+)[;)]", 1))
    return F.coalesce(null_if_empty(token), F.lit("unknown"))
