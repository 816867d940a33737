"""What a load reads of earlier batches: staged keys and contents held before, on change records made up for the tests."""

import re
import tempfile

from tests.conftest import feed_df, record
from vaultline.operators.staging import stage_new, unstaged
from vaultline.plans.vault_load import STAGING, read_table, write_slice

ADDRESSES = "user_service.public.user_addresses"
HOME, WORK = "00000000-0000-4000-8000-0000000000a1", "00000000-0000-4000-8000-0000000000b2"


def test_staged_keys_are_read_within_the_batchs_offsets(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    target = tempfile.mkdtemp(prefix="run-")
    old = [record(ADDRESSES, i, after={"n": i}, partition=p) for i in range(50) for p in (0, 1)]
    write_slice(stage_new(feed_df(spark, old)), target, STAGING, 0)
    again = feed_df(spark, [r for r in old if r[2] >= 45] + [record(ADDRESSES, i, after={"n": i}) for i in range(50, 53)] * 2)
    new = unstaged(again, read_table(spark, target, STAGING))
    assert sorted((r.partition, r.offset) for r in new.collect()) == [(0, 50), (0, 51), (0, 52)]
    plan = new._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = " ".join(re.findall(r"PushedFilters: \[(.*)", plan))
    assert "GreaterThanOrEqual(offset,45)" in pushed and "LessThanOrEqual(offset,52)" in pushed
    part = read_table(spark, target, STAGING).select("topic", "partition", "offset").rdd.glom().collect()
    assert all(rows == sorted(rows) for rows in part)
    empty = feed_df(spark, [])
    assert unstaged(empty, read_table(spark, target, STAGING)).count() == 0
