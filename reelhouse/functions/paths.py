"""Library paths: media files, sidecars and base names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def media_path(account: Column | str, video_id: Column | str) -> Column:
    """``VIDEOS/<account>/<video_id>.mp4``, the library-relative media path."""
    return F.concat(F.lit("VIDEOS/"), _c(account), F.lit("/"), _c(video_id), F.lit(".mp4"))


def page_address(account: Column | str, video_id: Column | str) -> Column:
    """The public page of an item; NULL without an account or id."""
    return F.concat(F.lit("https://www.tiktok.com/@"), _c(account), F.lit("/video/"), _c(video_id))


def sidecar_of_media(path: Column | str) -> Column:
    """The sidecar beside a media file: a final ``.mp4`` becomes ``.info.json``."""
    return F.regexp_replace(_c(path), r"\.mp4$", ".info.json")


def media_of_sidecar(path: Column | str) -> Column:
    """The media file beside a sidecar: a final ``.info.json`` becomes ``.mp4``."""
    return F.regexp_replace(_c(path), r"\.info\.json$", ".mp4")


def relative_to_library(path: Column | str, root: str) -> Column:
    """A path made relative to the parent of ``root`` when it lies under it
    (``/srv/media/VIDEOS/a/b.info.json`` -> ``VIDEOS/a/b.info.json``), else
    unchanged.  Case-sensitive."""
    parent = root.rstrip("/").rsplit("/", 1)[0] + "/"
    col = _c(path)
    return F.when(col.startswith(parent), F.substring(col, len(parent) + 1, 1 << 30)).otherwise(col)


def base_name(path: Column | str, suffix: str = "") -> Column:
    """Text after the last ``/`` (the whole text without one), minus a final
    ``suffix``."""
    name = F.substring_index(_c(path), "/", -1)
    if suffix:
        name = F.regexp_replace(name, _regex_escape(suffix) + "$", "")
    return name


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
