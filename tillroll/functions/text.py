"""Column functions for free text and email addresses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F; `trim` only removes the ASCII space.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Placeholders that exporters write for a missing value in a text column.
BLANK_VALUES = ("", "nan")


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text so comparisons ignore case and surrounding whitespace."""
    return F.lower(stripped(text))


def null_if_in(text: Column, null_values: Sequence[str] = BLANK_VALUES) -> Column:
    """Replace text that exactly matches one of `null_values` with null."""
    return F.when(~text.isin(*null_values), text)


def tidy_email(email: Column) -> Column:
    """Trim and lowercase an email address, returning null if it is blank."""
    return null_if_in(normalize_text(email))


def email_domain(email: Column) -> Column:
    """Extract the text after the last @, or return null if there is no @."""
    return F.when(email.contains("@"), F.substring_index(email, "@", -1))


def is_valid_email(email: Column) -> Column:
    """Check that the address has an @ and a dot in its domain. Never returns null."""
    return F.coalesce(email_domain(email).contains("."), F.lit(False))


def alphabetical_sort_key(text: Column) -> Column:
    """Return a collated sort key comparing letters, then accents, then case: a, A, b, B, é, z."""
    return F.collate(text, "UNICODE")


def trigrams(text: Column) -> Column:
    """Extract the distinct trigrams of code points in a single pass over the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))
