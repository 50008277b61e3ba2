"""Text column expressions: trimming, blanks, joining, safe file names, mail bodies.

All of these stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules
from .entities import html_unescape

#: Every character that Unicode counts as white space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, including U+00A0 and U+3000."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with an empty result as NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def norm_key(c: Column | str) -> Column:
    """Trimmed, upper-cased text used as a match key; blank is NULL."""
    return F.upper(clean_text(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text of only white space."""
    return clean_text(c).isNull()


def join_nonblank(cols: list[Column | str], sep: str = "/") -> Column:
    """Join the trimmed non-blank parts with ``sep``; all blank gives ''."""
    return F.concat_ws(sep, *[clean_text(c) for c in cols])


def safe_name(c: Column | str) -> Column:
    """Replace each character Windows forbids in a file name with '_'."""
    forbidden = rules.WINDOWS_FORBIDDEN
    return F.translate(col(c), forbidden, "_" * len(forbidden))


def clean_body(c: Column | str) -> Column:
    """Decode HTML entities, drop invisible characters, turn odd spaces into spaces."""
    decoded = html_unescape(col(c))
    dropped = F.regexp_replace(decoded, r"[\uFFFD\u200B\u200C\u200D\uFEFF]", "")
    return F.regexp_replace(dropped, r"[\u00A0\u2002\u2003\u2009\u200A]", " ")


def contains_any(c: Column, words) -> Column:
    """True when ``c`` contains any of ``words`` (plain substring tests)."""
    out = F.lit(False)
    for w in words:
        out = out | F.coalesce(c.contains(w), F.lit(False))
    return out
