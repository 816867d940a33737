"""The profile of much-changed users, on change records made up for the test."""

from tests.conftest import feed_df, record
from vaultline.jobs.vault_jobs import satellite_hot_parent_profile
from vaultline.plans import vault_load

USERS = "user_service.public.users"
IDS = [f"00000000-0000-4000-8000-00000000000{n}" for n in (1, 2)]


def test_profile_checks_the_changes_once(spark, tmp_path, monkeypatch):
    rows = [record(USERS, i, after={"user_external_id": IDS[i == 5], "first_name": "A" if i < 2 else "B"}) for i in range(6)]
    feed_df(spark, rows).write.parquet(f"{tmp_path}/change_feed.parquet")
    stored, write = [], vault_load.materialize
    monkeypatch.setattr(vault_load, "materialize", lambda df, name: stored.append(name) or write(df, name))
    got = satellite_hot_parent_profile(spark, str(tmp_path), bucket_size=2).collect()
    assert [tuple(r)[1:] for r in got] == [(5, 2, 3, 2), (1, 1, 1, 1)]
    assert stored == ["changes"]
