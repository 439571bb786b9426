"""Merging the accounts of one publisher."""

import datetime as dt
import json
import os

from reelhouse.plans.publishers import MERGE_RENAMED_ACCOUNTS_SQL, merge_renamed_accounts
from reelhouse.sources.tables import read_table, write_catalog
from tests.support import assert_same_rows


def test_matches_reference_sql(spark, small, odd):
    for location in (small, odd):
        assert_same_rows(merge_renamed_accounts(spark, location), MERGE_RENAMED_ACCOUNTS_SQL, location)


def test_blocked_publisher_stays_blocked_under_a_new_name(spark, scratch):
    """Records made up for the test: the blocked ``old`` comes back as ``new`` with the same uploader id."""
    day = dt.datetime(2026, 1, 1)
    bodies = [{"id": "v1", "uploader": "old", "uploader_id": "77"}, {"id": "v2", "uploader": "New ", "uploader_id": "77"},
              {"id": "v3", "uploader": "other", "uploader_id": "78"}, {"id": "v4", "uploader_id": "other.id"}]
    base, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_catalog({
        "accounts": spark.createDataFrame([(1, "old", 0), (2, "other", 1), (3, None, 1)], "account_id long, username string, is_valid int"),
        "videos": spark.createDataFrame([(1, "v1", "OLD"), (2, "v2", "new"), (3, "v3", "other"), (4, "v9", "nobody"), (5, "v8", None)],
                                        "id long, video_id string, account string"),
        "sidecars": spark.createDataFrame([(f"/{i}", day, json.dumps(b)) for i, b in enumerate(bodies)],
                                          "file_path string, modified_at timestamp_ntz, body string"),
        "presort_queue": spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "queue_pos long, video_id long"),
        "playlist_queue": spark.createDataFrame([(1, 2, 4), (2, 3, 2)], "id long, video_id long, account_id long"),
    }, base)
    rows = {r.username: tuple(r)[2:] for r in merge_renamed_accounts(spark, base, out).collect()}
    assert rows == {"old": (1, 0, 2), "New ": (1, 0, 2), "other": (2, 1, 1), None: (3, 1, 0), "other.id": (5, 1, 0)}
    accounts = {r.account_id: (r.username, r.is_valid) for r in read_table(spark, out, "accounts").collect()}
    assert accounts == {1: ("old", 0), 2: ("other", 1), 3: (None, 1), 5: ("other.id", 1)}
    assert {r.id: r.account for r in read_table(spark, out, "videos").collect()} == {
        1: "old", 2: "old", 3: "other", 4: "nobody", 5: None}
    # The new name was active until the merge, so its item leaves the queues; the blocked one's stays as it was.
    assert sorted(r.queue_pos for r in read_table(spark, out, "presort_queue").collect()) == [1, 3]
    assert [(r.video_id, r.account_id) for r in read_table(spark, out, "playlist_queue").collect()] == [(3, 2)]
