"""String helpers for SQL quoting, flags, delimited fields and name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.schema import MEMBER_SEPARATOR

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder for a missing value in a delimited field.
MISSING_VALUE_TOKEN = "nan"


def quoted(*parts: str) -> str:
    """Build a quoted SQL identifier from parts that may contain dots, spaces or backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's trim only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def yes_no_flag(text: Column) -> Column:
    """Map exactly 'Y' to true, exactly 'N' to false and anything else to null."""
    return F.when(text == "Y", True).when(text == "N", False)


def yes_no_text(flag: Column) -> Column:
    """Map a boolean to 'Y' or 'N'; the inverse of :func:`yes_no_flag`."""
    return F.when(flag, "Y").when(~flag, "N")


def first_member(delimited: Column) -> Column:
    """Return the first value of a delimited field such as 'PT---ES', preserving empty strings."""
    first_value = strip(F.substring_index(delimited, MEMBER_SEPARATOR, 1))
    return F.nullif(first_value, F.lit(MISSING_VALUE_TOKEN))


def split_values(delimited: Column) -> Column:
    """Split a delimited field into an array, preserving whitespace and empty strings."""
    return F.split(delimited, MEMBER_SEPARATOR)


def name_key(name: Column) -> Column:
    """Normalise a company name to a lowercase key of Unicode letters and digits.

    The Greek word-final sigma is replaced with the standard sigma, so that the key is
    insensitive to both spacing and case.
    """
    lowercased = F.replace(F.lower(name), F.lit("ς"), F.lit("σ"))
    return F.regexp_replace(lowercased, r"[^\p{L}\p{Nd}]+", "")
