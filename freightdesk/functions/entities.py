"""HTML5 character references as column expressions, so that mail bodies stay inside the JVM.

A reference begins at ``&`` and never contains another one, so a text is split there and each
part is decoded at its beginning. Names are looked up in one constant map.
"""

from __future__ import annotations

import html
from functools import lru_cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Looked up first, as a map is searched from its beginning.
COMMON = ("nbsp", "amp", "lt", "gt", "quot", "apos")
_NUMBER = r"^#(?:[xX]([0-9a-fA-F]+)|([0-9]+));?"
#: The names that count without a semicolon too, even right before other letters.
_BARE = sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
_REPLACEMENT = "�"


@lru_cache(maxsize=1)
def _names() -> str:
    names = sorted((n[:-1] for n in html5 if n.endswith(";")), key=lambda n: (n not in COMMON, n))
    return "\x02".join(f"{n}\x01{html5[n + ';']}" for n in names)


@lru_cache(maxsize=1)
def _first_characters() -> str:
    """What the numbers under 160 stand for; many are controls that have another meaning in HTML."""
    return "\x02".join(html.unescape(f"&#{code};") for code in range(160))


def _character(code: Column) -> Column:
    """The character of a number, as HTML5 reads it: no surrogates, nothing for non-characters."""
    low = code.bitwiseAND(0xFFFF)
    return (F.when(code < 160, F.get(F.split(F.lit(_first_characters()), "\x02"), code.cast("int")))
            .when((code > 0x10FFFF) | code.between(0xD800, 0xDFFF), _REPLACEMENT)
            .when((low >= 0xFFFE) | code.between(0xFDD0, 0xFDEF), "")
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")))


def _numbered(part: Column) -> Column:
    """A part that begins with a number, decoded."""
    def digits(group: int) -> Column:
        return F.ltrim(F.regexp_extract(part, _NUMBER, group), F.lit("0"))

    # More than eight digits are beyond the last character, whatever they are.
    code = F.when(part.rlike("^#[xX]"), F.conv(F.concat(F.lit("0"), F.left(digits(1), F.lit(8))), 16, 10)) \
        .otherwise(F.concat(F.lit("0"), F.left(digits(2), F.lit(8)))).cast("long")
    return F.concat(_character(code), F.regexp_replace(part, _NUMBER, ""))


def _named(part: Column) -> Column:
    """A part that begins with a name, decoded; any other part with its ``&`` back."""
    names = F.str_to_map(F.lit(_names()), F.lit("\x02"), F.lit("\x01"))
    end = F.instr(part, ";")
    whole = F.when(end.between(2, 33), F.try_element_at(names, F.substring_index(part, ";", 1)))
    bare = F.regexp_extract(part, f"^(?:{'|'.join(_BARE)})", 0)
    return F.coalesce(F.concat(whole, F.substr(part, end + 1)),
                      F.when(bare != "", F.concat(F.try_element_at(names, bare), F.substr(part, F.length(bare) + 1))),
                      F.concat(F.lit("&"), part))


def html_unescape(text: Column) -> Column:
    """Character references decoded by the HTML5 rules, as Python's html module does it."""
    parts = F.transform(F.split(text, "&"), lambda part, i: F.when(i == 0, part)
                        .when(part.rlike(_NUMBER), _numbered(part)).otherwise(_named(part)))
    return F.when(text.contains("&"), F.array_join(parts, "")).otherwise(text)
