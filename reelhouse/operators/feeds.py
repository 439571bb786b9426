"""Saved account listings: entries, discovery and download planning.

A listing is one JSON document per fetch of an account: ``entries`` newest
first, each with an id, addresses, duration, description and formats.  A
document without ``entries`` is itself one entry.  Positions are 1-based and
count NULL entries, which are then skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import formats as fmt
from reelhouse.functions.names import name_key, order_key
from reelhouse.functions.paths import media_path, sidecar_of_media
from reelhouse.operators.accounts import account_directory
from reelhouse.operators.reports import per_account

DOWNLOAD_QUOTA = 100
NEW_PER_ACCOUNT = 2


def feed_entries(feeds: DataFrame, depth: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL entry: ``account, fetched_at, entry_pos, e`` plus
    the ``keep`` columns of ``feeds``.

    ``e`` is the entry struct.  ``depth`` keeps only the first ``depth``
    positions (all when ``None``).
    """
    j = F.from_json("body", schemas.FEED_JSON)
    has_entries = F.array_contains(F.json_object_keys("body"), "entries")
    single = F.array(F.struct(*[j[f.name].alias(f.name) for f in schemas.FEED_ENTRY.fields]))
    entries = F.when(has_entries, j["entries"]).otherwise(single)
    if depth is not None:
        entries = F.slice(entries, 1, depth)
    exploded = feeds.select("account", "fetched_at", *keep, F.posexplode(entries).alias("pos", "e"))
    return exploded.where(F.col("e").isNotNull()).select(
        "account", "fetched_at", *keep, (F.col("pos") + 1).cast("int").alias("entry_pos"), "e")


def typed_entries(feeds: DataFrame) -> DataFrame:
    """Entries as typed columns: ``account, fetched_at, entry_pos, video_id,
    url, webpage_url, duration, description, n_formats``."""
    e = F.col("e")
    return feed_entries(feeds).select(
        "account", "fetched_at", "entry_pos",
        e["id"].alias("video_id"), e["url"].alias("url"), e["webpage_url"].alias("webpage_url"),
        e["duration"].alias("duration"), e["description"].alias("description"),
        F.when(e["formats"].isNull(), F.lit(0)).otherwise(F.size(e["formats"])).cast("int").alias("n_formats"),
    )


def entry_stream_urls(feeds: DataFrame) -> DataFrame:
    e = F.col("e")
    return feed_entries(feeds).select(
        "account", "fetched_at", "entry_pos", e["id"].alias("video_id"),
        fmt.stream_url(e["url"], e["formats"]).alias("stream_url"))


def preferred_formats(feeds: DataFrame) -> DataFrame:
    e = F.col("e")
    choice, chosen = fmt.preferred_format(e["formats"])
    return feed_entries(feeds).select(
        "account", "fetched_at", "entry_pos", e["id"].alias("video_id"),
        choice.alias("choice"), chosen.alias("format"))


def _known_ids(videos: DataFrame) -> DataFrame:
    return videos.where(F.col("video_id").isNotNull()).select(F.col("video_id").alias("_known"))


def unseen_entries(feeds: DataFrame, videos: DataFrame) -> DataFrame:
    """Entries with a non-empty id that no catalog row has (tombstones count as seen)."""
    ids = feed_entries(feeds).select("account", "fetched_at", "entry_pos", F.col("e.id").alias("video_id")) \
        .where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    return ids.join(_known_ids(videos), F.col("video_id") == F.col("_known"), "left_anti")


def latest_listings(feeds: DataFrame) -> DataFrame:
    """Per matching account name, the latest fetch (ties: greatest body)."""
    keyed = feeds.withColumn("name_key", name_key("account"))
    latest = keyed.groupBy("name_key").agg(
        F.max_by(F.struct("account", "fetched_at", "body"), F.struct("fetched_at", "body")).alias("f"))
    return latest.select("name_key", "f.account", "f.fetched_at", "f.body")


def discover(feeds: DataFrame, accounts: DataFrame, videos: DataFrame, limit: int = 3,
             depth: int = 5, seed: int = 0) -> DataFrame:
    """A small batch of unseen, playable items from shuffled active accounts.

    Accounts are taken in seeded shuffle order and each is exhausted (first
    ``depth`` positions of its latest listing) before the next.  Returns
    ``rank, video_id, account, duration, description, stream_url, page_url``.
    """
    active = account_directory(accounts).where(F.col("is_valid") == 1).select(
        "name_key", F.col("username"), order_key(seed, "username").alias("okey"), "account_id")
    listings = latest_listings(feeds).join(active, "name_key")
    entries = feed_entries(listings, depth, keep=("username", "okey", "account_id"))
    e = F.col("e")
    cand = entries.select(
        "okey", "account_id", "entry_pos", e["id"].alias("video_id"), F.col("username").alias("account"),
        F.coalesce(e["duration"], F.lit(0.0)).alias("duration"),
        F.coalesce(e["description"], F.lit("")).alias("description"),
        fmt.stream_url(e["url"], e["formats"]).alias("stream_url"),
        F.coalesce(e["webpage_url"], F.concat(F.lit("https://www.tiktok.com/@"), F.col("username"),
                                              F.lit("/video/"), e["id"])).alias("page_url"),
    ).where(F.col("stream_url").isNotNull() & (F.col("stream_url") != ""))
    unseen = cand.join(_known_ids(videos), F.col("video_id") == F.col("_known"), "left_anti")
    order = [F.col("okey"), F.col("account_id"), F.col("entry_pos")]
    top = unseen.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "video_id", "account", "duration", "description", "stream_url", "page_url")


def fetch_plan(accounts: DataFrame, videos: DataFrame, quota: int = DOWNLOAD_QUOTA) -> DataFrame:
    """Active accounts with fewer than ``quota`` catalog items with an id
    (tombstones count; empty accounts are kept): ``username, video_count``."""
    counts = per_account(videos.where(F.col("video_id").isNotNull()), accounts,
                         F.count(F.lit(1)).alias("_n"))
    active = accounts.where(F.col("is_valid") == 1).select("account_id", "username")
    plan = active.join(counts, "account_id", "left").select(
        "username", F.coalesce("_n", F.lit(0)).cast("long").alias("video_count"))
    return plan.where(F.col("video_count") < quota)


def skip_list(videos: DataFrame, archive: DataFrame) -> DataFrame:
    """Archive lines that stop known items from being fetched again:
    ``tiktok <video_id>`` per catalog row under its account, plus the shared
    archive lines (``account`` NULL, meaning every account)."""
    own = videos.where(F.col("video_id").isNotNull()).select(
        "account", F.concat(F.lit("tiktok "), F.col("video_id")).alias("line"))
    shared = archive.select(F.lit(None).cast("string").alias("account"), F.col("value").alias("line"))
    return own.unionByName(shared)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fetch_manifest(feeds: DataFrame, accounts: DataFrame, videos: DataFrame, archive: DataFrame,
                   quota: int = DOWNLOAD_QUOTA, per_account_new: int = NEW_PER_ACCOUNT) -> DataFrame:
    """Downloads of a fetch run: per planned account, the first
    ``per_account_new`` entries of its latest listing that are not on its
    skip list, with target paths."""
    # Of accounts that share a name, the owner alone decides whether it is fetched.
    owners = account_directory(accounts).select("account_id")
    plan = (fetch_plan(accounts.join(owners, "account_id", "left_semi"), videos, quota)
            .select(name_key("username").alias("name_key"), "username"))
    listings = latest_listings(feeds).join(plan, "name_key")
    entries = feed_entries(listings, keep=("name_key", "username"))
    ids = entries.select("name_key", "username", "entry_pos", F.col("e.id").alias("video_id")) \
        .where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    own = videos.where(F.col("video_id").isNotNull()).select(
        name_key("account").alias("_ok"), F.col("video_id").alias("_ov"))
    ids = ids.join(own, (F.col("name_key") == F.col("_ok")) & (F.col("video_id") == F.col("_ov")), "left_anti")
    stripped = _strip(F.col("value"))
    shared = archive.where(stripped.startswith("tiktok ")).select(
        F.substring(stripped, 8, 1 << 30).alias("_av")).distinct()
    ids = ids.join(shared, F.col("video_id") == F.col("_av"), "left_anti")
    first = Window.partitionBy("name_key", "username").orderBy("entry_pos")
    kept = ids.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= per_account_new)
    media = media_path(F.col("username"), F.col("video_id"))
    return kept.select("username", "video_id", "entry_pos", media.alias("media_path"),
                       sidecar_of_media(media).alias("sidecar_path"))


def download_outcomes(manifest: DataFrame, arrived: DataFrame, videos: DataFrame) -> DataFrame:
    """Per planned download: ``username, video_id, entry_pos, outcome``.

    ``missing`` when none of the ``arrived`` records is of the item, else
    ``refreshed`` when ``videos`` (the catalog before the run) had it, else ``new``.
    """
    came = arrived.select(F.col("video_id").alias("_came")).distinct()
    known = _known_ids(videos).distinct()
    return (manifest.join(came, F.col("video_id") == F.col("_came"), "left")
            .join(known, F.col("video_id") == F.col("_known"), "left")
            .select("username", "video_id", "entry_pos", F.when(F.col("_came").isNull(), "missing")
                    .when(F.col("_known").isNotNull(), "refreshed").otherwise("new").alias("outcome")))


# A sketch keeps up to 2**14 hashes: counts are exact below that, and the
# relative standard error is under 1 percent above.
SKETCH_BITS = 14


def listing_stats(feeds: DataFrame) -> DataFrame:
    """Per listed account: fetches, entries with an id and the approximate
    number of distinct ids, from one theta sketch an account, merged map-side."""
    listings = feeds.groupBy("account").agg(F.count(F.lit(1)).alias("listings"))
    ids = feed_entries(feeds).select("account", F.col("e.id").alias("id")).where(F.col("id") != "")
    counts = ids.groupBy("account").agg(
        F.count(F.lit(1)).alias("entries"),
        F.theta_sketch_estimate(F.theta_sketch_agg("id", F.lit(SKETCH_BITS))).cast("double").alias("approx_ids"))
    return listings.join(counts, "account", "left").select(
        "account", "listings", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("approx_ids", F.lit(0.0)).alias("approx_ids"))
