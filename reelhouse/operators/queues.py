"""Fair queues: the playlist and the review queue.

Both queues take turns across accounts.  Each account's qualifying items are
numbered 1, 2, ... (the item's *round*); positions then run over round 1 of
every account, round 2 of every account, and so on, with accounts in a seeded
shuffle order (``order_key``) that is the same in every round.  Randomness
changes the order, never the members.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.names import order_key
from reelhouse.operators.accounts import attach_accounts
from reelhouse.operators.numbering import PREFIX_BLOCK, exclusive_running_max, materialize, number_by_rounds, rank_within

# Statuses a playlist can draw from, each with the setting that switches it on.
STATUS_SWITCHES = {
    "sehr_gut": "use_sehr_gut",
    "gut": "use_gut",
    "e3": "use_e3_status",
    "pending": "use_pending",
}
# Item columns that playlist options ask for.
PROFILE = ("status", "mode1", "mode2", "duration", "width", "used_count", "is_transformed")
# Per-account cap when ``max_per_acc`` is NULL.
UNCAPPED_PER_ACCOUNT = 999
# Width of the id ranges that split one account's items during numbering.
ID_BUCKET = 1 << 16


@dataclass(frozen=True)
class PlaylistConfig:
    """One row of ``playlist_config``; NULL options are ``None``."""

    id: int = 1
    use_sehr_gut: int | None = 1
    use_gut: int | None = 1
    use_pending: int | None = 0
    use_e3_status: int | None = 0
    use_mode1: int | None = None
    use_mode2: int | None = None
    time_gt: int | None = None
    time_lt: int | None = None
    min_width: int | None = None
    only_rot: int | None = None
    max_used: int | None = 0
    max_per_acc: int | None = 2
    worklist_mode: str | None = "select"

    @classmethod
    def from_row(cls, row) -> PlaylistConfig:
        d = row.asDict()
        return cls(**{f.name: d.get(f.name) for f in fields(cls)})

    def columns(self) -> dict[str, Column]:
        """The options as typed literal columns, for ``playlist_predicate``."""
        out = {}
        for f in fields(self):
            value = getattr(self, f.name)
            kind = "string" if f.name == "worklist_mode" else "int"
            out[f.name] = F.lit(value).cast(kind)
        return out

    @property
    def cap(self) -> int:
        return UNCAPPED_PER_ACCOUNT if self.max_per_acc is None else int(self.max_per_acc)


def config_columns(configs: DataFrame) -> dict[str, Column]:
    """The options of a joined ``playlist_config`` row, for ``playlist_predicate``."""
    return {f.name: F.col(f"cfg_{f.name}") for f in fields(PlaylistConfig)}


def playlist_predicate(items_status: Column, cfg: dict[str, Column]) -> Column:
    """Whether an item qualifies under one set of playlist options.

    ``cfg`` maps option names to columns (literals for one known row, or
    joined columns for many).  Status must be one switched on (NULL is off);
    a non-zero ``use_mode1``/``use_mode2`` needs that flag set; durations are
    bounded inclusively by ``time_gt``/``time_lt``; ``min_width`` bounds
    width; ``used_count <= max_used`` with NULL meaning 0; a non-zero
    ``only_rot`` needs ``is_transformed = only_rot``.  Other NULL options
    impose nothing, and a NULL item value fails its test.
    """
    status_ok = F.lit(False)
    for status, switch in STATUS_SWITCHES.items():
        status_ok = status_ok | ((items_status == F.lit(status)) & (cfg[switch] == 1))
    return (
        status_ok
        & ((F.coalesce(cfg["use_mode1"], F.lit(0)) == 0) | (F.col("mode1") == 1))
        & ((F.coalesce(cfg["use_mode2"], F.lit(0)) == 0) | (F.col("mode2") == 1))
        & (cfg["time_gt"].isNull() | (F.col("duration") >= cfg["time_gt"]))
        & (cfg["time_lt"].isNull() | (F.col("duration") <= cfg["time_lt"]))
        & (cfg["min_width"].isNull() | (F.col("width") >= cfg["min_width"]))
        & (F.col("used_count") <= F.coalesce(cfg["max_used"], F.lit(0)))
        & ((F.coalesce(cfg["only_rot"], F.lit(0)) == 0) | (F.col("is_transformed") == cfg["only_rot"]))
    )


def _active_items(items: DataFrame, accounts: DataFrame) -> DataFrame:
    """Items of active accounts, with ``account_id`` and ``username`` of the account."""
    return (
        attach_accounts(items, accounts, how="inner")
        .where(F.col("acc_is_valid") == 1)
        .withColumnRenamed("acc_account_id", "account_id")
        .withColumnRenamed("acc_username", "username")
        .drop("acc_is_valid")
    )


def eligible(videos: DataFrame, accounts: DataFrame, config: PlaylistConfig) -> DataFrame:
    """Items that qualify for a playlist under ``config``: physical, of an
    active account and passing ``playlist_predicate``; with the owning
    ``account_id`` and ``username``."""
    items = videos.where((F.col("is_physical") == 1) & playlist_predicate(F.col("status"), config.columns()))
    return _active_items(items, accounts)


def reviewable(videos: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pending, physical items of active accounts, with ``account_id`` and ``username``."""
    items = videos.where((F.col("status") == "pending") & (F.col("is_physical") == 1))
    return _active_items(items, accounts)


def account_order(accounts: DataFrame, seed: int = 0) -> DataFrame:
    """One shuffle key per active account (``account_id, username, order_key``),
    the same in every round of a queue."""
    return accounts.where(F.col("is_valid") == 1).select(
        "account_id", "username", order_key(seed, "username").alias("order_key"))


def rank_in_account(items: DataFrame, cap: Column | int, keys: Sequence[str] = ("account_id",),
                    out_col: str = "round") -> DataFrame:
    """Number each account's items 1, 2, ... by ``id`` and keep those up to ``cap``.

    One account may own a large share of the catalog.  Items are first ranked
    within id ranges, where all beyond ``cap`` drop out, and then over what is
    left; no task receives a whole account, whatever the cap.
    """
    id_range = F.floor(F.col("id") / ID_BUCKET)
    in_range = Window.partitionBy(*keys, id_range).orderBy("id")
    left = items.withColumn(out_col, F.row_number().over(in_range)).where(F.col(out_col) <= cap).drop(out_col)
    return rank_within(materialize(left), keys, ["id"], [id_range], out_col).where(F.col(out_col) <= cap)


def build_playlist(videos: DataFrame, accounts: DataFrame, config: PlaylistConfig,
                   seed: int = 0) -> DataFrame:
    """Playlist queue under one set of options.

    Returns ``video_id`` (``videos.id``), ``account_id``, ``username``,
    ``rel_path`` and a gapless ``sort_order`` from 1.  Options become
    literals, so Catalyst folds the unused ones away and pushes the rest into
    the Parquet scan.
    """
    items = eligible(videos, accounts, config).select("id", "rel_path", "account_id", "username")
    ranked = rank_in_account(items, config.cap)
    keyed = materialize(ranked.withColumn("order_key", order_key(seed, "username")))
    numbered = number_by_rounds(keyed, "round", "order_key", "sort_order", tiebreak=["account_id"])
    return numbered.select(
        F.col("id").alias("video_id"), "account_id", "username", "rel_path", "sort_order"
    )


def build_playlists_by_config(videos: DataFrame, accounts: DataFrame, configs: DataFrame,
                              seed: int = 0) -> DataFrame:
    """One playlist per ``playlist_config`` row, each under its own options.

    Settings are tested against item profiles (the distinct combinations of
    the columns that options ask for), which hardly grow with the catalog;
    each item then meets only the settings it qualifies for.  Items are
    numbered per ``(config_id, account)`` and interleaved per config;
    ``sort_order`` restarts at 1 in each config.
    """
    cfg_df = configs.select(*[F.col(f.name).alias(f"cfg_{f.name}") for f in fields(PlaylistConfig)])
    cfg = config_columns(cfg_df)
    physical = videos.where((F.col("is_physical") == 1) & F.col("status").isin(*STATUS_SWITCHES))
    items = _active_items(physical.select("id", "account", *PROFILE), accounts)
    profiles = physical.select(*PROFILE).distinct().join(
        cfg_df, playlist_predicate(F.col("status"), cfg))
    settings = profiles.select(F.struct(*PROFILE).alias("profile"), "cfg_id", "cfg_max_per_acc")
    joined = items.select("id", "account_id", "username", F.struct(*PROFILE).alias("item")) \
        .join(settings, F.col("item").eqNullSafe(F.col("profile"))).drop("item", "profile")
    cap = F.coalesce(F.col("cfg_max_per_acc"), F.lit(UNCAPPED_PER_ACCOUNT))
    ranked = rank_in_account(joined, cap, ["cfg_id", "account_id"])
    keyed = materialize(ranked.withColumn("order_key", order_key(seed, "username")))
    numbered = number_by_rounds(keyed, "round", "order_key", "sort_order",
                                tiebreak=["account_id"], partition_cols=["cfg_id"])
    return numbered.select(
        F.col("cfg_id").cast("int").alias("config_id"),
        F.col("id").alias("video_id"),
        "account_id",
        "sort_order",
    )


def build_review_queue(videos: DataFrame, accounts: DataFrame, seed: int = 0) -> DataFrame:
    """Review queue of pending, physical items of active accounts.

    Each account's items are numbered by last sync time (NULL first), ties by
    ``id``, with no cap.  One account may own a large share of the catalog,
    so that numbering is split by sync day (id range for NULL times).
    Returns ``video_id`` and a gapless ``queue_pos`` from 1.
    """
    items = materialize(reviewable(videos, accounts).select("id", "id_zeitpunkt_ytdlp", "account_id", "username"))
    ts = F.col("id_zeitpunkt_ytdlp")
    ranked = rank_within(
        items, ["account_id"], [ts.asc_nulls_first(), F.col("id")],
        [ts.isNotNull(), F.to_date(ts), F.when(ts.isNull(), F.floor(F.col("id") / ID_BUCKET))],
        "round",
    )
    keyed = materialize(ranked.withColumn("order_key", order_key(seed, "username")))
    numbered = number_by_rounds(keyed, "round", "order_key", "queue_pos", tiebreak=["account_id"])
    return numbered.select(F.col("id").alias("video_id"), "queue_pos")


def turn_taking(rows: DataFrame) -> DataFrame:
    """How evenly accounts take turns in queues of ``queue, pos, account_id``.

    Returns ``queue, account_id, items, first_pos, last_pos, max_gap,
    out_of_turn``.  An item's turn is its rank among its account's items; it is
    out of turn when an item of a later turn stands before it.  Neither a whole
    queue nor a whole account meets in one task.
    """
    spans = ["queue", "account_id"]
    turns = materialize(rank_within(materialize(rows), spans, ["pos"], [F.floor(F.col("pos") / PREFIX_BLOCK)], "turn"))
    last = exclusive_running_max(turns, "pos", "pos", "before", spans)
    ahead = exclusive_running_max(last, "pos", "turn", "highest", ["queue"])
    return ahead.groupBy(*spans).agg(
        F.count(F.lit(1)).alias("items"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"),
        F.max(F.col("pos") - F.col("before")).alias("max_gap"),
        F.count_if(F.col("highest") > F.col("turn")).alias("out_of_turn"))
