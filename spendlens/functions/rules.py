"""Row rules of the feed: identifier check, generic and vaccine flags, ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is a letter, a decimal digit or an underscore.
_NOT_WORD = "[^\\p{L}\\p{Nd}_]"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def vaccine_pattern(words: Sequence[str], fragments: Sequence[str]) -> str:
    """Regex matching any of ``words`` as a whole word, or any fragment anywhere."""
    word_alt = "|".join(words)
    whole_words = f"(^|{_NOT_WORD})({word_alt})({_NOT_WORD}|$)"
    return "|".join([whole_words, *fragments])


def is_vaccine(column: Column | str, words: Sequence[str], fragments: Sequence[str]) -> Column:
    """True when the (already upper-cased) name names a vaccine; case-sensitive."""
    return _col(column).rlike(vaccine_pattern(words, fragments))


def is_generic(brand: Column | str, generic: Column | str) -> Column:
    """A drug row is generic when its normalised brand name equals its generic name."""
    return _col(brand) == _col(generic)


def matches_id(column: Column | str, pattern: str) -> Column:
    """True when the identifier matches ``pattern`` in full."""
    return _col(column).rlike(pattern)


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` when the denominator is positive, else null."""
    den = _col(denominator)
    return F.when(den > 0, _col(numerator) / den)
