"""Text expressions: sections, word counts, episode labels, tokens, integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum section length: a section closes at the first full stop after it
# grows past this many characters.
SECTION_LIMIT = 3000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def section_pattern(limit: int = SECTION_LIMIT) -> str:
    """Regex whose successive matches are the sections of ``text + ' '``.

    Words are the pieces between single spaces and each is followed by one
    space.  A section closes after a word ending in '.' once its length,
    trailing space included, is over ``limit``: the lazy run of at least
    ``limit - 1`` characters followed by ``". "`` is exactly the shortest such
    prefix.  A '.' followed by a space always ends a non-empty word, so empty
    words from double spaces never close a section.  The second alternative
    takes the remainder.
    """
    if limit < 1:
        raise ValueError("section limit must be at least 1")
    return rf"(?s).{{{limit - 1},}}?\. |.+"


def sections(text, limit: int = SECTION_LIMIT) -> Column:
    """Array of the sections of ``text``; they concatenate to ``text + ' '``.

    When the text ends exactly at a cut, the empty remainder is kept as a
    last section, so an episode's section count matches the sequential rule.
    """
    parts = F.regexp_extract_all(F.concat(_col(text), F.lit(" ")),
                                 F.lit(section_pattern(limit)), 0)
    last = F.element_at(parts, -1)
    closed = (F.length(last) > limit) & last.endswith(". ")
    return F.when(closed, F.array_append(parts, F.lit(""))).otherwise(parts)


def word_count(text) -> Column:
    """Pieces after splitting on single spaces, empty pieces included."""
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1).cast("bigint")


def after_first_underscore(podcast) -> Column:
    """The episode key after its first underscore, or the whole key."""
    return F.element_at(F.split(_col(podcast), "_", 2), -1)


def episode_label(name, podcast) -> Column:
    """Program name, one space, then the key after its first underscore.

    NULL when the name is NULL; the name is used exactly as stored.
    """
    return F.concat(_col(name), F.lit(" "), after_first_underscore(podcast))


def key_date(podcast) -> Column:
    """Date after the last underscore of the key when it is a valid yyyy-MM-dd."""
    tail = F.substring_index(_col(podcast), "_", -1)
    return F.when(tail.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(tail, "yyyy-MM-dd"))


# Tokens for image search: maximal runs of at least four Unicode letters.
TOKEN_PATTERN = r"\p{L}{4,}"


def tokens(text) -> Column:
    """Distinct lower-cased tokens of ``text``; empty array for NULL text."""
    runs = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.array_distinct(F.transform(runs, lambda t: F.lower(t)))


# Terms: maximal runs of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def terms(text) -> Column:
    """Lower-cased terms of ``text`` in order; empty array for NULL text."""
    runs = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(runs, F.lower)


# A plain integer: optional sign and ASCII digits, white space around allowed.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def integer_or_null(text) -> Column:
    """``text`` as a bigint when it is a plain integer in range, else NULL."""
    digits = F.regexp_extract(_col(text), INTEGER_PATTERN, 1)
    return F.when(_col(text).rlike(INTEGER_PATTERN), digits.try_cast("bigint"))
