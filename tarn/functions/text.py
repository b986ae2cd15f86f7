"""Tokenisation of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, newline, carriage return and form feed.
# Everything else (punctuation, accents, other Unicode) belongs to a token.
SEPARATORS = r"[ \t\n\r\f]+"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text``: maximal runs of non-separator
    characters; case and punctuation are kept and no token is empty."""
    return F.filter(F.split(text, SEPARATORS, -1), lambda t: t != "")
