"""Standard spelling of ZIP codes, city names and state codes.

Raw place names differ in case, accents and spacing, and ZIP codes exported as
numbers lose their leading zeros. These expressions give equal places equal
text, so joins on ZIP code and groupings by city or state line up.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode.

    Every letter in Latin-1 Supplement and the Latin Extended blocks whose canonical
    decomposition is an ASCII letter plus combining marks (so 'ã' -> 'a',
    'ç' -> 'c', 'Ê' -> 'E').
    """
    accented, base = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        first = decomposed[0]
        if (len(decomposed) > 1 and first.isascii() and first.isalpha()
                and all(unicodedata.combining(c) for c in decomposed[1:])):
            accented.append(ch)
            base.append(first)
    return "".join(accented), "".join(base)


ACCENTED, UNACCENTED = _accent_table()


def plain_text(col: Column | str) -> Column:
    """Lower-case text without accents, also those written as marks of their own."""
    c = F.translate(F.lower(F.col(col) if isinstance(col, str) else col), ACCENTED, UNACCENTED)
    return F.regexp_replace(c, r"\p{M}+", "")


def trim_white(col: Column) -> Column:
    """Text without white space of any kind (tabs, non-breaking spaces) at its ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    """NULL where the text is empty."""
    return F.when(col != "", col)


def std_zip(col: Column | str) -> Column:
    """Trimmed ZIP; blank is NULL; 1-4 digits are left-padded with zeros to 5."""
    z = trim_white(F.col(col) if isinstance(col, str) else col)
    return F.when(z == "", F.lit(None).cast("string")).when(
        z.rlike("^[0-9]{1,4}$"), F.lpad(z, 5, "0")).otherwise(z)


def std_city(col: Column | str) -> Column:
    """Trimmed, single-spaced, lower-case city without accents; blank is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    c = F.translate(F.lower(c), ACCENTED, UNACCENTED)
    # Accents written as marks of their own, after their letter.
    return blank_to_null(F.regexp_replace(c, r"\p{InCombiningDiacriticalMarks}+", ""))


def std_state(col: Column | str) -> Column:
    """Trimmed upper-case state code; blank is NULL."""
    s = F.upper(trim_white(F.col(col) if isinstance(col, str) else col))
    return blank_to_null(s)
