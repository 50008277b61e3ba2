"""Money and quantity parsing from typed text.

Text keeps only its digits and dots. A '-' before the first digit marks a credit, so a
credit is never billed as a charge. No digits reads as 0 (``blank``); more than one dot
is ``malformed`` and NULL. Values are rounded half up to four decimals. Decimal commas
are not supported: '1.234,56' reads as 1.23456.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col

MONEY = "decimal(18,4)"
OK, BLANK, MALFORMED = "ok", "blank", "malformed"


def _kept(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"[^0-9.]", "")


def _negative(c: Column) -> Column:
    return F.coalesce(c.cast("string").rlike(r"^[^0-9]*-"), F.lit(False))


def _magnitude(kept: Column) -> Column:
    return F.round(kept.try_cast("decimal(38,18)"), 4).try_cast(MONEY)


def _status(kept: Column, magnitude: Column) -> Column:
    dots = F.length(kept) - F.length(F.replace(kept, F.lit("."), F.lit("")))
    return (F.when(~kept.rlike("[0-9]"), F.lit(BLANK))
            .when((dots > 1) | magnitude.isNull(), F.lit(MALFORMED))
            .otherwise(F.lit(OK)))


def _value(status: Column, magnitude: Column, negative: Column, blank_as_zero: bool) -> Column:
    blank = F.lit(0).cast(MONEY) if blank_as_zero else F.lit(None).cast(MONEY)
    signed = F.when(negative, -magnitude).otherwise(magnitude).cast(MONEY)
    return (F.when(status == BLANK, blank).when(status == MALFORMED, F.lit(None).cast(MONEY))
            .otherwise(signed))


def money_status(c: Column | str) -> Column:
    """ok, blank or malformed."""
    kept = _kept(col(c))
    return _status(kept, _magnitude(kept))


def parse_money(c: Column | str, blank_as_zero: bool = True) -> Column:
    """Signed decimal(18,4); blank is 0 (or NULL), malformed is NULL."""
    c = col(c)
    kept = _kept(c)
    mag = _magnitude(kept)
    return _value(_status(kept, mag), mag, _negative(c), blank_as_zero)


def with_money(df: DataFrame, columns: dict[str, str], blank_as_zero: bool = True,
               status_suffix: str | None = "_status") -> DataFrame:
    """Add parsed money ``{out: source}`` (and ``out + status_suffix``) in staged
    projections, so each text is scanned once per row."""
    s1 = {}
    for o, src in columns.items():
        s1[f"__mk_{o}"] = _kept(col(src))
        s1[f"__mn_{o}"] = _negative(col(src))
    df = df.withColumns(s1)
    df = df.withColumns({f"__mm_{o}": _magnitude(F.col(f"__mk_{o}")) for o in columns})
    df = df.withColumns({f"__ms_{o}": _status(F.col(f"__mk_{o}"), F.col(f"__mm_{o}"))
                         for o in columns})
    out = {o: _value(F.col(f"__ms_{o}"), F.col(f"__mm_{o}"), F.col(f"__mn_{o}"), blank_as_zero)
           for o in columns}
    if status_suffix is not None:
        out.update({o + status_suffix: F.col(f"__ms_{o}") for o in columns})
    tmp = [f"__m{k}_{o}" for o in columns for k in "knms"]
    return df.withColumns(out).drop(*tmp)
