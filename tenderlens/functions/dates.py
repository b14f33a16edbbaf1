"""Column expressions for parsing export dates and for date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_DATE = r"\A(\d\d?)/(\d\d?)/(\d\d)\z"
_SHORT_DATE_OF_THIS_CENTURY = r"\A\d\d?/\d\d?/(?:[0-5]\d|6[0-8])\z"
# Fast path for most dates: zero-padded, years 2000-2059, days 1-28 (valid in every month).
_PLAIN_SHORT_DATE = r"\A(?:0[1-9]|1\d|2[0-8])/(?:0[1-9]|1[0-2])/[0-5]\d\z"

_MICROSECONDS_PER_DAY = 86_400_000_000


def parse_short_date(text: Column) -> Column:
    """Parse day/month/year with a two-digit year: 69-99 map to 19xx and 00-68 to 20xx.

    Other formats and invalid dates return null. Spark's 'yy' pattern maps every year to 20xx
    and depends on the session's time parser policy, so the string is rewritten as an ISO date
    instead. Most dates take a fast path that skips the expensive regex replacement.
    """

    def parse_with_century(century: int) -> Column:
        return F.regexp_replace(text, _SHORT_DATE, f"{century}$3-$2-$1").try_cast(
            "date"
        )

    day, month, year = (F.substring(text, start, 2).cast("int") for start in (1, 4, 7))
    return (
        F.when(text.rlike(_PLAIN_SHORT_DATE), F.make_date(year + 2000, month, day))
        .when(text.rlike(_SHORT_DATE_OF_THIS_CENTURY), parse_with_century(20))
        .when(text.rlike(_SHORT_DATE), parse_with_century(19))
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))


def month_index(year: Column, month: Column) -> Column:
    """Convert a year and month to a sequential month index."""
    return year * 12 + month - 1
