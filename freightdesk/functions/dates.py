"""Date parsing for typed and extracted dates, day-first, per row.

Numeric dates are validated by one whole-string pattern per family (year first with
'/', '-' or '.'; day or month first with '/' or '-', the same separator twice), split
into parts and parsed strictly, so 31/02/2025 is not a date and month-first is tried
next. The order is: year/month/day, day/month/year, month/day/year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col, strip_ws

_YEAR_FIRST = r"^\d{4}([/.\-])\d{1,2}\1\d{1,2}$"
_YEAR_LAST = r"^\d{1,2}([/\-])\d{1,2}\1\d{4}$"
_SEPARATORS = r"[/.\-]"
# English month names, for '30 Dec 2025' and 'December 30, 2025'.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
_ABBREV_FORMAT = r"^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})$"
_FULL_FORMAT = r"^([A-Za-z]+)\s+(\d{1,2}),\s+(\d{4})$"
# A trailing time of day: a space, then H:MM or H:MM:SS.
_TIME_SUFFIX = r"\s\d{1,2}:\d{2}(:\d{2})?$"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(iso, "yyyy-MM-dd")


def _numeric(s: Column) -> Column:
    p = F.split(s, _SEPARATORS)
    a, b, c = F.get(p, 0), F.get(p, 1), F.get(p, 2)
    return (F.when(s.rlike(_YEAR_FIRST), _ymd(a, b, c))
            .when(s.rlike(_YEAR_LAST), F.coalesce(_ymd(c, b, a), _ymd(c, a, b))))


def _month_number(name: Column, full: bool) -> Column:
    pairs = []
    for i, m in enumerate(MONTH_NAMES):
        pairs += [F.lit(m if full else m[:3]), F.lit(str(i + 1))]
    return F.try_element_at(F.create_map(*pairs), F.lower(name))


def _named(s: Column) -> Column:
    def g(pattern, i):
        return F.regexp_extract(s, pattern, i)
    abbrev = _ymd(g(_ABBREV_FORMAT, 3), _month_number(g(_ABBREV_FORMAT, 2), False),
                  g(_ABBREV_FORMAT, 1))
    full = _ymd(g(_FULL_FORMAT, 3), _month_number(g(_FULL_FORMAT, 1), True),
                g(_FULL_FORMAT, 2))
    return F.coalesce(F.when(s.rlike(_ABBREV_FORMAT), abbrev), F.when(s.rlike(_FULL_FORMAT), full))


def date_text(c: Column | str, lenient: bool = False) -> Column:
    """The text a date is parsed from: trimmed, and for lenient parsing without a time."""
    s = strip_ws(col(c))
    return F.regexp_replace(s, _TIME_SUFFIX, "") if lenient else s


def date_from_text(s: Column | str, lenient: bool = False) -> Column:
    """Parse prepared text (see ``date_text``); pass a column so it is read once."""
    s = col(s)
    return F.coalesce(_numeric(s), _named(s)) if lenient else _numeric(s)


def parse_day_first(c: Column | str) -> Column:
    """Date from trimmed text by the numeric formats; NULL when none fits."""
    return date_from_text(date_text(c))


def parse_lenient(c: Column | str) -> Column:
    """Like ``parse_day_first`` after dropping a time of day, plus month-name forms."""
    return date_from_text(date_text(c, True), True)


def with_dates(df: DataFrame, columns: dict[str, str], lenient: bool = False) -> DataFrame:
    """Add parsed dates ``{out: source}`` in two projections, so each text is prepared
    once per row and the generated code stays small."""
    tmp = {f"__dt_{o}": date_text(src, lenient) for o, src in columns.items()}
    staged = df.withColumns(tmp)
    return staged.withColumns({o: date_from_text(f"__dt_{o}", lenient)
                               for o in columns}).drop(*tmp)


def as_date_text(c: Column | str) -> Column:
    """A date as 'yyyy/MM/dd' text; NULL stays NULL."""
    return F.date_format(col(c), "yyyy/MM/dd")


def month_key(c: Column | str) -> Column:
    """Six-digit year and month, 'yyyyMM'."""
    return F.date_format(col(c), "yyyyMM")


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(col(c), "Mon"), 7)
