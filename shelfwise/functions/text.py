"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters or digits in any script; everything else
# is kept as it is between words.
_PIECES = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_WORD = r"^[\p{L}\p{N}]"


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every letter-or-digit run and lower-case
    the rest, leaving separators alone: ``o'BRIEN`` -> ``O'Brien``,
    ``mary-jane`` -> ``Mary-Jane``. NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.regexp_extract_all(col, F.lit(_PIECES), 1)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(_WORD),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def file_slug(title: str) -> str:
    """File-name stem for a report title: lower-cased, each run of characters
    outside ``a-z0-9`` replaced by one underscore, outer underscores removed."""
    import re

    return re.sub(r"[^a-z0-9]+", "_", title.lower()).strip("_")
