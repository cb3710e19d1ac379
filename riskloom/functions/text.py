"""Text cleaning expressions (Column -> Column), all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word for title casing is a maximal run of Unicode letters and decimal
# digits; everything between words is kept as its own piece.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
# The whitespace characters collapsed in names: space, tab, LF, VT, FF, CR.
_WHITESPACE_RUN = "[ \t\n\u000b\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(_col(c))


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every run of whitespace into a single space."""
    return F.regexp_replace(_col(c), _WHITESPACE_RUN, " ")


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of each letter/digit run, lower the rest.

    Unlike `initcap`, which splits on spaces only, this splits on any
    non-alphanumeric character, so "o'neil mary-JANE" becomes "O'Neil Mary-Jane".
    NULL stays NULL and the empty string stays empty.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def clean_text(c: Column | str) -> Column:
    """Strip outer spaces, then title-case: the standard label cleaning."""
    return title_case(trim_spaces(c))


def clean_person_name(c: Column | str) -> Column:
    """Strip outer spaces, collapse inner whitespace runs, then title-case."""
    return title_case(collapse_whitespace(trim_spaces(c)))


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL text that is empty or only Unicode whitespace."""
    return F.regexp_like(_col(c), F.lit(r"^[\s\p{Z}\u0085\x1c-\x1f]*$"))
