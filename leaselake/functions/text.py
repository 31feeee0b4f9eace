"""String helpers that handle all Unicode whitespace, including the no-break space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

# The characters with the Unicode White_Space property, and the same set as a Java regex.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if there is no match.

    `regexp_extract` would return an empty string, which costs a JVM exception inside `try_cast`.
    """
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def extract_last_word(text: Column | str) -> Column:
    """Return the substring after the last ASCII space, or the whole string if there is none."""
    return substring_index(text, " ", -1)


def to_lower_alphanumeric(text: Column | str) -> Column:
    """Lowercase the string and remove all characters except a-z and 0-9."""
    return regexp_replace(lower(text), "[^a-z0-9]+", "")
