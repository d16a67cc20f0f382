"""Text normalisation that matches how people clean names and emails by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII blanks, the Unicode
# separator categories (no-break space, ideographic space, ...), the four
# information separators and NEL.
_WS = r"[\s\p{Z}\x1c-\x1f\x85]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(col(c), rf"^{_WS}+|{_WS}+$", "")


def title_case_runs(c: str | Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Any non-letter (space, apostrophe, hyphen, digit) ends a run, and non-ASCII
    letters are letters: ``o'brien`` -> ``O'Brien``, ``MARY-JANE smith`` ->
    ``Mary-Jane Smith``. ``initcap`` differs: it only starts words after spaces.
    The value is split just before each letter that follows a non-letter; then
    each piece gets its first character upper-cased and the others lower-cased
    (lower-casing first would split words at the dot of a capital dotted I).
    """
    pieces = F.split(col(c), r"(?<=\P{L})(?=\p{L})", -1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def contains_ignore_case(c: str | Column, word: str) -> Column:
    """True when ``word`` occurs anywhere in the value in any case; NULL counts as false."""
    return F.coalesce(F.lower(col(c)).contains(word.lower()), F.lit(False))
