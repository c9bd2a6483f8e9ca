"""Tokenisers for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space that separates words when folding: space, tab, LF, CR, VT, FF.
WHITESPACE_RUN = "[ \\t\\n\\r\\x0B\\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c) -> Column:
    """Split at every single space; runs, leading and trailing spaces give empty tokens
    and an empty line gives one empty token. Tabs never split."""
    return F.split(_col(c), " ", -1)


def space_count(c) -> Column:
    """Number of space characters in the text."""
    text = _col(c)
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def folded_words(c) -> Column:
    """Split at runs of ASCII white space, drop empty pieces, lower-case each word."""
    pieces = F.split(_col(c), WHITESPACE_RUN, -1)
    return F.transform(F.filter(pieces, lambda w: w != ""), lambda w: F.lower(w))
