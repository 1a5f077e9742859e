"""Space tokenization with the semantics of a JDK ``String.split(" ")``.

An empty line gives one empty token.  Otherwise trailing U+0020 spaces are
removed; a line that becomes empty gives no token, and the rest is split at
every single space, so leading or doubled spaces give empty tokens.  Tabs,
carriage returns, punctuation, case and Unicode form stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column) -> Column:
    """The array of tokens of ``line``; empty for an all-space line."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
