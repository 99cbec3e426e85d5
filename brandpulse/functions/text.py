"""Text expressions: title case and printable row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: Column) -> Column:
    """Lower-case ``c``, then upper-case every letter that starts the value or
    follows a character that is neither a letter nor a digit.

    Unlike ``initcap`` (which only starts words after spaces) this turns
    ``Sign-up Drive`` into ``Sign-Up Drive`` and ``x (twitter)`` into
    ``X (Twitter)``. Spaces are kept as they are.
    """
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}\p{N}])")
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(c.isNotNull(), F.array_join(capped, ""))


def key_string(*cols: str | Column) -> Column:
    """Values joined by ``|``: integers in decimal, dates as yyyy-MM-dd,
    NULL as an empty string."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws("|", *parts)
