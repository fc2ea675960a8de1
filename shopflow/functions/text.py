"""Text expressions: word splitting and name masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_NAME = "Unknown"
MASK_SUFFIX = "****"


def split_words(line: Column) -> Column:
    """Split at every single space (U+0020) and nowhere else.

    Case and punctuation stay, tabs stay inside tokens, and consecutive, leading or
    trailing spaces give empty tokens; an empty line is one empty token.
    """
    return F.split(line, " ", -1)


def mask_name(name: Column) -> Column:
    """``Unknown`` for a NULL or empty name, else its first character and four asterisks.

    Characters are Unicode code points, so a CJK or accented initial stays whole.
    """
    return (F.when(name.isNull() | (name == F.lit("")), F.lit(UNKNOWN_NAME))
            .otherwise(F.concat(F.substring(name, 1, 1), F.lit(MASK_SUFFIX))))
