"""Choosing among the formats of a listed entry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _present(codec: Column) -> Column:
    """A codec is present unless it equals ``'none'`` (NULL counts as present)."""
    return ~codec.eqNullSafe(F.lit("none"))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def stream_url(url: Column, formats: Column) -> Column:
    """The playable address of an entry.

    The entry's own ``url`` when non-empty; else the url of the first format
    whose codecs are both present, when non-empty; else the url of the last
    format (as listed); NULL without formats.
    """
    both = F.filter(formats, lambda f: _present(f["vcodec"]) & _present(f["acodec"]))
    first_both = F.try_element_at(both, F.lit(1))
    last = F.try_element_at(formats, F.lit(-1))
    return F.coalesce(_nonempty(url), _nonempty(first_both["url"]), last["url"])


def preferred_format(formats: Column) -> tuple[Column, Column]:
    """``(choice, format)`` of the download format selection.

    Best means last listed: the last MP4 video-only format plus the last M4A
    audio-only format (``'split'``, ``'<video>+<audio>'``); else the last
    MP4 with both codecs (``'combined'``); else ``'fallback'``, ``'mp4'``.
    """
    video = F.try_element_at(F.filter(formats, lambda f: (f["ext"] == "mp4") & _present(f["vcodec"])
                                      & f["acodec"].eqNullSafe(F.lit("none"))), F.lit(-1))
    audio = F.try_element_at(F.filter(formats, lambda f: (f["ext"] == "m4a") & f["vcodec"].eqNullSafe(F.lit("none"))
                                      & _present(f["acodec"])), F.lit(-1))
    combined = F.try_element_at(F.filter(formats, lambda f: (f["ext"] == "mp4") & _present(f["vcodec"])
                                         & _present(f["acodec"])), F.lit(-1))
    split = video.isNotNull() & audio.isNotNull()
    choice = F.when(split, "split").when(combined.isNotNull(), "combined").otherwise("fallback")
    fmt = (F.when(split, F.concat(video["format_id"], F.lit("+"), audio["format_id"]))
           .when(combined.isNotNull(), combined["format_id"]).otherwise(F.lit("mp4")))
    return choice, fmt
