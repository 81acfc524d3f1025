"""Month arithmetic on creation times and archive names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Unix seconds at which the years 1 and 10000 begin.
FIRST_SECOND, END_SECOND = -62135596800, 253402300800


def created_month(created_utc: Column | str) -> Column:
    """'YYYY-MM' in UTC of a creation time given as integer Unix seconds in text.

    NULL, text that is not an integer and times outside the years 1 to 9999 give
    NULL. The session's time zone has no influence.
    """
    c = F.col(created_utc) if isinstance(created_utc, str) else created_utc
    secs = F.when(c.rlike("\\A-?[0-9]+\\z"), c.try_cast("decimal(38,0)"))
    days = F.when((secs >= FIRST_SECOND) & (secs < END_SECOND), F.floor(secs.cast("bigint") / 86400).cast("int"))
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM")


def archive_month(archive_file: Column | str) -> Column:
    """'YYYY-MM' named in an archive file name such as RC_2006-03."""
    c = F.col(archive_file) if isinstance(archive_file, str) else archive_file
    m = F.regexp_extract(c, "([0-9]{4}-[0-9]{2})", 1)
    return F.when(m != "", m)


def months_between_names(later: Column, earlier: Column) -> Column:
    """Whole calendar months from month name ``earlier`` to ``later``."""
    def index(m: Column) -> Column:
        return (F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int"))
    return index(later) - index(earlier)
