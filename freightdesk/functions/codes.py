"""Code mappings: container buckets, carrier codes, supplier contacts, currencies,
booking and order numbers. Each is a JVM-side ``when`` chain built from ``rules``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules
from .text import clean_text, col, contains_any, norm_key


def container_key(c: Column | str) -> Column:
    """A container text as the two buckets below read it: upper-cased, NULL as ''."""
    return F.coalesce(F.upper(col(c)), F.lit(""))


def container_type_rates(c: Column | str) -> Column:
    """Rate-card bucket: a '40' is 40HQ with HQ/HIGH/CUBE else 40GP; a '20' is 20GP."""
    return rates_bucket(container_key(c))


def rates_bucket(u: Column) -> Column:
    """``container_type_rates`` of a container key."""
    return (F.when(u.contains("40"), F.when(contains_any(u, rules.HIGH_CUBE_WORDS_RATES),
                                             F.lit(rules.C40HQ)).otherwise(F.lit(rules.C40GP)))
            .when(u.contains("20"), F.lit(rules.C20GP))
            .otherwise(F.lit(rules.CUNKNOWN)))


def container_type_report(c: Column | str) -> Column:
    """Report bucket: the leftmost size of 20, 40 or 45 decides, then the words."""
    return report_bucket(container_key(c))


def report_bucket(u: Column) -> Column:
    """``container_type_report`` of a container key."""
    size = F.regexp_extract(u, "(20|40|45)", 1)
    high = contains_any(u, rules.HIGH_CUBE_WORDS_REPORT)
    return (F.when(size == "20", F.lit(rules.C20GP))
            .when(size.isin("40", "45"), F.when(high, F.lit(rules.C40HQ))
                  .otherwise(F.lit(rules.C40GP)))
            .when(high, F.lit(rules.C40HQ))
            .when(u.contains("TEU"), F.lit(rules.C20GP))
            .when(u.contains("FEU"), F.lit(rules.C40GP))
            .otherwise(F.lit(rules.CUNKNOWN)))


def carrier_code(c: Column | str) -> Column:
    """Printed carrier name to its rate-card code; unknown names stay as trimmed upper."""
    return carrier_code_from_key(norm_key(c))


def carrier_code_from_key(name: Column | str) -> Column:
    """Carrier code from an already trimmed, upper-cased name (pass a column)."""
    name = col(name)
    out = name
    for words, code in reversed(rules.CARRIER_RULES):
        out = F.when(contains_any(name, words), F.lit(code)).otherwise(out)
    return out


def is_srts(c: Column | str) -> Column:
    """True when a supplier name or text contains SRTS in any case."""
    return F.coalesce(F.upper(col(c)).contains(rules.SRTS), F.lit(False))


def supplier_contact(c: Column | str) -> Column:
    """Accounting contact: the SRTS company name, else the trimmed supplier name."""
    return F.when(is_srts(c), F.lit(rules.SRTS_CONTACT)).otherwise(clean_text(c))


def currency_code(c: Column | str) -> Column:
    """Three ASCII letters upper-cased, else a symbol's code, else USD."""
    return currency_from_text(clean_text(c))


def currency_from_text(t: Column) -> Column:
    """``currency_code`` of a trimmed text."""
    out = F.lit(rules.DEFAULT_CURRENCY)
    for symbol, code in reversed(rules.CURRENCY_SYMBOLS):
        out = F.when(F.coalesce(t.contains(symbol), F.lit(False)), F.lit(code)).otherwise(out)
    return F.when(F.coalesce(t.rlike("^[A-Za-z]{3}$"), F.lit(False)), F.upper(t)).otherwise(out)


def _booking_patterns() -> list[str]:
    """Patterns for a booking number (group 1), the surest announcement first.

    Behind a separator any run of five letters, digits, dashes or slashes is a number. Without
    one it has to look like a number: two letters, then four letters, digits or dashes.
    """
    word = f"(?:{'|'.join(rules.BOOKING_WORDS)})"
    tag = f"(?:{'|'.join(rules.BOOKING_TAGS)})"
    separated = rf"\s*[{rules.BOOKING_SEPARATORS}]\s*([a-z\d/-]{{5,}})"
    bare = r"\s+([a-z]{2,}[a-z\d-]{4,})"
    return [rf"{word}\s*{tag}{separated}", word + separated, rf"{word}\s+{tag}{bare}", word + bare]


def booking_number(clean_body: Column | str) -> Column:
    """First accepted token of the booking patterns, in priority order, upper-cased."""
    found = []
    for pattern in _booking_patterns():
        token = F.upper(F.regexp_extract(col(clean_body), "(?iU)" + pattern, 1))
        found.append(F.when((token != "") & ~token.isin(*rules.BOOKING_STOP_TOKENS), token))
    return F.coalesce(*found)


def order_number(subject: Column | str) -> Column:
    """Letters and digits right after the first ORDER NO and optional spaces."""
    # The first announcement decides, even if only a later one is followed by a number.
    rest = F.regexp_extract(col(subject), rf"(?isU)^.*?{rules.ORDER_NUMBER_WORDS}\s*(.*)$", 1)
    return F.nullif(F.regexp_extract(rest, r"^([A-Za-z0-9]+)", 1), F.lit(""))
