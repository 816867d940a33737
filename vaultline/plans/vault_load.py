"""Model-driven load of a mixed-topic change feed into every hub, link and satellite.

Storage layout under a target folder: ``<table>/batch_id=<n>/`` for the staging
table and each vault table.  A batch overwrites only its own ``batch_id`` slice,
so a retried batch replaces what a failed attempt wrote, and prior state is read
as ``batch_id < n``.  Tables therefore belong to one sequence of batch ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.model import VaultModel
from vaultline.operators.images import route, row_images
from vaultline.operators.latest import has_latest, newest_versions, read_latest, update_latest
from vaultline.operators.sequence import DEFAULT_BUCKET_SIZE
from vaultline.operators.staging import stage_new
from vaultline.operators.vault import all_tables, build_vault, earliest_hub_rows, satellite_changes, table_changes, with_validity
from vaultline.session import discard, materialize, path_exists

STAGING, QUARANTINE = "staging", "quarantine"
# What the vault path reads from staged rows, and takes from each row image.
ROUTED_COLUMNS = ("topic", "partition", "offset", "kafka_ts_ms", "kafka_ts_us", "payload", "op", "source_ts_ms",
                  "error_msg", "value_bytes")
IMAGE_COLUMNS = ("topic", "partition", "offset", "kafka_ts_us", "op", "is_deleted", "image", "image_text",
                 "change_ts")


def change_sets(staged: DataFrame, model: VaultModel, topics: Iterable[str] | None = None,
                stored: list[DataFrame] | None = None) -> dict[str, DataFrame]:
    """Per-topic typed change sets (accepted images only) from staged rows.

    Each topic's checked images are stored as a table before the ``accepted`` filter.  Several vault tables read them, and
    a filter on a computed column would repeat the JSON parsing and type checks that it comes from, once for each mention.
    ``stored`` receives these tables, for the caller to discard.
    """
    wanted = list(topics) if topics is not None else list(model.topics())

    def one(topic: str) -> DataFrame:
        images = row_images(route(staged, [topic])).select(*IMAGE_COLUMNS)
        return materialize(table_changes(images, model, model.table(topic), accepted_only=False), "changes")

    # The topics are independent jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=8) as pool:
        checked_sets = list(pool.map(one, wanted))
    if stored is not None:
        stored.extend(checked_sets)
    return {t: c.where("accepted") for t, c in zip(wanted, checked_sets)}


def satellite_parents(model: VaultModel) -> dict[str, str]:
    """Each satellite's parent column."""
    return {t.satellite.name: model.parent_id_column(t.parent) for t in model.tables}


def tables_for(model: VaultModel, names: Iterable[str]) -> set[str]:
    """Topics whose records feed any of the named vault tables."""
    names = set(names)
    topics = set()
    for t in model.tables:
        feeds = {t.satellite.name, t.parent} | {link.name for link in t.links} | \
            {p.hub for link in t.links for p in link.parents}
        if feeds & names:
            topics.add(t.topic)
    return topics


def build_from_feed(raw: DataFrame, model: VaultModel, only: Iterable[str] | None = None,
                    loaded_at: dt.datetime | None = None, by: str = "type",
                    bucket_size: int = DEFAULT_BUCKET_SIZE, topics: Iterable[str] | None = None,
                    content_unique: bool = False) -> dict[str, DataFrame]:
    """The vault of a whole feed loaded into an empty vault, as lazy DataFrames (no vault table is written).

    The staged records and the checked images of each needed topic are stored as scratch tables, because each feeds
    several tables (a hub, links and a satellite).
    """
    names = list(only) if only is not None else all_tables(model)
    needed = tables_for(model, names)
    if topics is not None:
        needed &= set(topics)
    # Only the topics that feed the wanted tables are read, deduplicated and decoded.
    wanted = raw.where(F.col("topic").isin(sorted(needed)))
    staged = stage_new(wanted, None, loaded_at, parsed=True).select(*ROUTED_COLUMNS)
    if len(needed) > 1:
        staged = materialize(staged, "staged", partition_by="topic")
    changes = change_sets(staged, model, sorted(needed))
    return build_vault(changes, model, None, loaded_at, names, by, bucket_size, content_unique)


def read_table(spark: SparkSession, target: str, name: str, before_batch: int | None = None,
               since_batch: int | None = None) -> DataFrame | None:
    """A stored table, or its rows from before or since a batch; None where it does not exist."""
    path = f"{target}/{name}"
    if not path_exists(spark, path):
        return None
    df = spark.read.option("basePath", path).parquet(path)
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    if since_batch is not None:
        df = df.where(F.col("batch_id") >= since_batch)
    return df.drop("batch_id")


def read_vault(spark: SparkSession, target: str, model: VaultModel,
               before_batch: int | None = None, validity: bool = True, settled: bool = True,
               only: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Stored vault tables, or the named ones; satellites get ``effective_to``/``is_current`` derived from the next version.

    With ``settled`` each hub key keeps its earliest-seen row; loads read the raw
    slices instead and settle only the keys of their batch.
    """
    out = {}
    for name in all_tables(model) if only is None else only:
        df = read_table(spark, target, name, before_batch)
        if df is None:
            continue
        if settled and name.startswith("hub_"):
            df = earliest_hub_rows(df, model.hub(name).id_column)
        if validity and name.startswith("sat_"):
            table = next(t for t in model.tables if t.satellite.name == name)
            df = with_validity(df, model.parent_id_column(table.parent))
        out[name] = df
    return out


def read_current(spark: SparkSession, target: str, model: VaultModel, only: Iterable[str]) -> dict[str, DataFrame]:
    """The named stored tables; satellites hold only the current version of each parent, found by its stored number."""
    only, latest = list(only), read_latest(spark, target)
    out = read_vault(spark, target, model, validity=False, only=only)
    for table in model.tables:
        name, parent = table.satellite.name, model.parent_id_column(table.parent)
        if name in out and latest is not None:
            number = latest.where(F.col("satellite") == name).select(F.col("parent_id").alias(parent), "source_system_id", "version_no")
            out[name] = out[name].join(number, [parent, "source_system_id", "version_no"]).withColumn("is_current", F.lit(True))
    return out


def _stored_latest(spark: SparkSession, target: str, model: VaultModel, batch_id: int) -> dict[str, DataFrame]:
    """Newest version of each satellite's parents from before a batch; a vault without that table gets it from its history."""
    parents = satellite_parents(model)
    if not has_latest(spark, target):
        history = {name: df for name in parents if (df := read_table(spark, target, name, batch_id)) is not None}
        if history:
            update_latest(spark, target, newest_versions(history, parents), batch_id - 1)
    latest = read_latest(spark, target, batch_id)
    return {} if latest is None else {
        name: latest.where(F.col("satellite") == name).withColumnRenamed("parent_id", parent) for name, parent in parents.items()}


def write_slice(df: DataFrame, target: str, name: str, batch_id: int) -> None:
    """Overwrite one batch's slice of a table (idempotent under retries)."""
    df.write.mode("overwrite").parquet(f"{target}/{name}/batch_id={batch_id}")


def load_batch(spark: SparkSession, raw: DataFrame, model: VaultModel, target: str, batch_id: int,
               loaded_at: dt.datetime | None = None, by: str = "type", bucket_size: int = DEFAULT_BUCKET_SIZE,
               parallel_writes: int = 8, content_unique: bool = False,
               only: Iterable[str] | None = None) -> list[str]:
    """Stage one batch of raw records and load its new records into every vault table.

    Images with values that do not fit their declared types go to the ``quarantine`` table with the names of these.
    Every table's slice for ``batch_id`` is overwritten, so rerunning a failed batch
    replaces its partial output.  Changes are compared with the stored newest versions, which the batch then updates;
    the satellites' history is read only with ``content_unique``, which refuses content that a parent held before.
    ``only`` limits the load to the named tables.  Returns the names of the tables written.
    """
    wanted = all_tables(model) if only is None else list(only)
    staged_before = read_table(spark, target, STAGING, batch_id)
    new = stage_new(raw, staged_before, loaded_at)
    write_slice(new, target, STAGING, batch_id)
    staged = spark.read.parquet(f"{target}/{STAGING}/batch_id={batch_id}")
    if staged.limit(1).count() == 0:
        # Nothing new (a replay): every table would receive no rows.  A retry of this
        # batch id reads the same earlier staging slices, so it stages nothing either.
        return []
    parents = satellite_parents(model)
    keyed = [name for name in wanted if content_unique or name not in parents]
    prior = read_vault(spark, target, model, batch_id, validity=False, settled=False, only=keyed)
    latest = _stored_latest(spark, target, model, batch_id)
    topics = sorted(tables_for(model, wanted))
    if only is not None or all(path_exists(spark, f"{target}/{name}") for name in wanted):
        # No table has to be made without rows, so only those that this batch feeds are written.
        seen = {r[0] for r in staged.where(F.col("topic").isin(topics)).select("topic").distinct().collect()}
        topics = [t for t in topics if t in seen]
        if not topics:
            return []
    checked: list[DataFrame] = []
    changes = change_sets(staged, model, topics, checked)
    try:
        tables = build_vault(changes, model, prior, loaded_at, wanted, by, bucket_size, content_unique, latest)
        tables[QUARANTINE] = reduce(DataFrame.unionByName, [
            df.where(~F.col("accepted")).select("topic", "partition", "offset", "image_json", "failed_columns")
            for df in checked])

        def write(item: tuple[str, DataFrame]) -> str:
            name, df = item
            if name.startswith("sat_"):
                df = df.drop("effective_to", "is_current")
            write_slice(df, target, name, batch_id)
            return name

        # The tables are independent jobs over the same stored change sets; submitting
        # them together keeps the cluster busy instead of running 26 small jobs in turn.
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            written = list(pool.map(write, tables.items()))
        added = {name: spark.read.parquet(f"{target}/{name}/batch_id={batch_id}") for name in parents if name in written}
        if added:
            update_latest(spark, target, newest_versions(added, parents), batch_id)
        return written
    finally:
        for df in checked:
            discard(df)


def dead_letters(spark: SparkSession, target: str, model: VaultModel) -> DataFrame:
    """Stored records of modelled topics that loaded nothing because they are damaged, with the reason.

    ``malformed``: key or value does not decode; ``ill_typed``: the values in ``failed_columns`` do not fit their
    declared types.  ``value_bytes`` is the value as received.
    """
    staged = read_table(spark, target, STAGING).where(F.col("topic").isin(list(model.topics())))
    key = ["topic", "partition", "offset"]
    malformed = staged.where("error_msg IS NOT NULL").select(
        *key, F.lit("malformed").alias("reason"), F.array().cast("array<string>").alias("failed_columns"), "value_bytes")
    rejected = read_table(spark, target, QUARANTINE)
    if rejected is None:
        return malformed
    ill_typed = rejected.join(staged.select(*key, "value_bytes"), key).select(
        *key, F.lit("ill_typed").alias("reason"), "failed_columns", "value_bytes")
    return malformed.union(ill_typed)


def row_counts(spark: SparkSession, vault: Mapping[str, DataFrame], model: VaultModel) -> DataFrame:
    """One row per vault table with its row count (0 for a table with no rows)."""
    parts = []
    for name in all_tables(model):
        df = vault.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "table_name string, row_count bigint"))
        else:
            parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def satellite_intake(spark: SparkSession, target: str, model: VaultModel) -> DataFrame:
    """For each satellite of a stored vault: usable changes received, versions kept of them, and parents.

    ``changes`` counts the staged records whose values fit their declared types and whose parent key is complete.
    """
    parents = satellite_parents(model)
    stored = read_vault(spark, target, model, validity=False, only=list(parents))
    tables = [t for t in model.tables if t.satellite.name in stored]
    checked: list[DataFrame] = []
    changes = change_sets(read_table(spark, target, STAGING), model, [t.topic for t in tables], checked)
    none = F.lit(0).cast("long")
    rows = []
    for table in tables:
        name = table.satellite.name
        received = satellite_changes(changes[table.topic], model, table).agg(F.count("*").alias("changes"))
        kept = stored[name].groupBy(parents[name]).agg(F.count("*").alias("n")).agg(
            F.coalesce(F.sum("n"), none).alias("versions"), F.count("*").alias("parents"))
        rows += [received.select(F.lit(name).alias("satellite"), "changes", none.alias("versions"), none.alias("parents")),
                 kept.select(F.lit(name).alias("satellite"), none.alias("changes"), "versions", "parents")]
    counts = reduce(DataFrame.unionByName, rows).groupBy("satellite").agg(
        *[F.sum(c).alias(c) for c in ("changes", "versions", "parents")])
    report = materialize(counts, "satellite-intake")
    for df in checked:
        discard(df)
    return report
