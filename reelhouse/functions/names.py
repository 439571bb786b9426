"""Account-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(c: Column | str) -> Column:
    """The matching form of an account name: lower-cased, trailing spaces removed.

    Names compare without case and trailing spaces; accents stay distinct.
    """
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def clean_account_name(c: Column | str) -> Column:
    """Clean one line of a hand-kept account list.

    Removes one greedy ``[...] `` tag run (from the first ``[`` through the
    last ``] ``), then trims and collapses every whitespace run to one space.
    """
    col = F.col(c) if isinstance(c, str) else c
    untagged = F.regexp_replace(col, r"\[.*\] ", "")
    return F.trim(F.regexp_replace(untagged, r"\s+", " "))


def order_key(seed: int | str, name: Column | str) -> Column:
    """Seeded shuffle key of a name: lower-case hex MD5 of ``'<seed>:' || name``.

    Unlike ``rand(seed)`` it does not depend on partitioning, so a seed always
    gives the same order.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
