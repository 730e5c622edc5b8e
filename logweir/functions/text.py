"""Column expressions for cleaning and matching text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName

# A byte-order mark (BOM) prefixed with 0xFF, which never occurs in valid UTF-8.
_ESCAPED_BOM = "CAST(X'FFEFBBBF' AS STRING)"


def escape_bom(line: Column) -> Column:
    """Escape a leading BOM before writing a line to a text file.

    Readers drop U+FEFF at the start of a file, and any line may come first in a part file. Lines that start with
    it are therefore prefixed with an invalid byte, which both `unescape_bom` and `strip_invalid_utf8` remove.
    """
    return F.when(
        line.startswith("\ufeff"),
        F.concat(F.expr(_ESCAPED_BOM), F.substr(line, F.lit(2))),
    ).otherwise(line)


def unescape_bom(line: Column) -> Column:
    unescaped = F.substr(line.cast("binary"), F.lit(2)).cast("string")
    return F.when(line.startswith(F.expr(_ESCAPED_BOM)), unescaped).otherwise(line)


def strip_invalid_utf8(line: Column) -> Column:
    """Remove invalid UTF-8 bytes from a string or binary line and return it as a string.

    Spark can only replace invalid bytes with U+FFFD. To preserve any U+FFFD already in the input, it is
    temporarily swapped for a line feed, which no line contains, while the replacement characters are removed.
    """
    text = line.cast("string")
    replacement_char = F.lit("\ufffd")
    placeholder = F.lit("\n")
    repaired = F.replace(
        F.make_valid_utf8(F.replace(text, replacement_char, placeholder)),
        replacement_char,
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.replace(repaired, placeholder, replacement_char)
    )


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, as required for hostnames. Other characters are unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
