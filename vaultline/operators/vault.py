"""Data Vault loaders: hubs, links and type-2 satellites from typed change sets.

Keys are hashes of business keys, so every table loads independently of the
others: no lookups between hubs, links and satellites.  Loads are insert-only;
against stored tables only new hub and link keys and new satellite versions are
produced.  Satellite validity (``effective_to``, ``is_current``) is derived from
the next version on read, so an incremental load never rewrites stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_diff, hash_key, link_hash_key
from vaultline.model import Hub, Link, SourceTable, VaultModel
from vaultline.operators.images import project_attributes, resolve_parent_key, type_check, typed_value
from vaultline.operators.sequence import DEFAULT_BUCKET_SIZE, drop_repeats, first_occurrences, number_versions

ATTR = "a_"
FIRST_SEEN = ["kafka_ts_us", "topic", "partition", "offset"]


def source_id(model: VaultModel, topic: Column) -> Column:
    """Registered id of the topic's source code (its hash key); NULL for an unregistered code."""
    code = F.get(F.split(topic, r"\."), 0)
    return F.when(code.isin(list(model.sources)), hash_key(code))


def _load_time(loaded_at: dt.datetime | None) -> Column:
    return (F.lit(loaded_at) if loaded_at else F.localtimestamp()).cast("timestamp_ntz")


def table_changes(images: DataFrame, model: VaultModel, table: SourceTable, accepted_only: bool = True) -> DataFrame:
    """Row images of one table, type-checked, with every field the load reads as raw text (``a_<field>``).

    Only rejected rows keep their image, as ``image_json``.
    """
    mine = images.where(F.col("topic") == table.topic)
    checked = type_check(mine, model, table)
    if accepted_only:
        checked = checked.where("accepted")
    projected = project_attributes(checked, model.read_fields(table), prefix=ATTR)
    rejected = F.when(~F.col("accepted"), F.to_json("image"))
    return projected.withColumn("image_json", rejected).drop("image", "image_text").withColumn("source_system_id", source_id(model, F.col("topic")))


def _key(table: SourceTable, model: VaultModel, hub: str, configured: str) -> Column:
    return resolve_parent_key(model, table, hub, configured, prefix=ATTR)


def hub_feed(changes: Mapping[str, DataFrame], model: VaultModel, hub: Hub) -> DataFrame | None:
    """Every business key of ``hub`` seen in any table: own keys and link parents (inferred members)."""
    parts = []
    for table in model.tables:
        df = changes.get(table.topic)
        if df is None:
            continue
        cols: dict[tuple[str, ...], Column] = {}
        if table.parent == hub.name:
            cols[(table.parent_key_fields[0],)] = F.col(ATTR + table.parent_key_fields[0])
        for link in table.links:
            for p in link.parents:
                if p.hub == hub.name:
                    cols[model.resolve_fields(table, p.hub, p.field)] = _key(table, model, p.hub, p.field)
        for c in cols.values():
            parts.append(df.select(c.alias("business_key"), "source_system_id", *FIRST_SEEN))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("business_key").isNotNull())


def load_hub(feed: DataFrame, hub: Hub, existing: DataFrame | None = None,
             loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row per new business key; the first record (by broker time, topic, partition, offset) fixes the source.

    ``min_by`` is a partial aggregate, so a key seen in millions of records is
    combined map-side before the shuffle.
    """
    first = F.struct(*[F.col(c) for c in FIRST_SEEN])
    rows = feed.groupBy("business_key").agg(F.min_by("source_system_id", first).alias("source_system_id"),
                                            F.min(first).alias("first_seen"))
    rows = rows.select(hash_key("business_key").alias(hub.id_column),
                       F.col("business_key").alias(hub.business_key.name),
                       "source_system_id", _load_time(loaded_at).alias("created_at"), "first_seen")
    if existing is not None:
        # A key already stored is added again only when this batch holds an earlier
        # record of it (records arrive out of broker-time order); readers keep the earliest.
        # Stored rows are narrowed to this batch's keys before their earliest is taken.
        old = (existing.select(hub.id_column, "first_seen")
               .join(rows.select(hub.id_column), hub.id_column, "left_semi")
               .groupBy(hub.id_column).agg(F.min("first_seen").alias("_old")))
        rows = (rows.join(old, hub.id_column, "left")
                .where(F.col("_old").isNull() | (F.col("first_seen") < F.col("_old"))).drop("_old"))
    return rows


def earliest_hub_rows(hub_rows: DataFrame, id_column: str) -> DataFrame:
    """One row per hub key: the one first seen earliest (a key has at most one row per batch)."""
    if "first_seen" not in hub_rows.columns:
        return hub_rows
    keep = F.min_by(F.struct(*[c for c in hub_rows.columns if c != id_column]), F.col("first_seen"))
    return hub_rows.groupBy(id_column).agg(keep.alias("_r")).select(id_column, "_r.*")


def link_feed(changes: Mapping[str, DataFrame], model: VaultModel, link: Link) -> DataFrame | None:
    """Parent keys of ``link`` from every table that carries it; records missing a parent write no link."""
    parts = []
    for table in model.tables:
        df = changes.get(table.topic)
        if df is None or link not in table.links:
            continue
        keys = {p.hub: _key(table, model, p.hub, p.field) for p in link.parents}
        sel = [keys[p.hub].alias(f"_k_{p.hub}") for p in link.parents]
        parts.append(df.select(*sel, "source_system_id", *FIRST_SEEN))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cond = None
    for p in link.parents:
        c = F.col(f"_k_{p.hub}").isNotNull()
        cond = c if cond is None else cond & c
    return out.where(cond)


def load_link(feed: DataFrame, link: Link, existing: DataFrame | None = None,
              loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row per new combination of parent keys; links never close."""
    first = F.struct(*[F.col(c) for c in FIRST_SEEN])
    key_cols = [f"_k_{p.hub}" for p in link.parents]
    rows = feed.groupBy(*key_cols).agg(F.min_by("source_system_id", first).alias("source_system_id"))
    rows = rows.select(
        link_hash_key({p.hub: F.col(f"_k_{p.hub}") for p in link.parents}).alias(link.id_column),
        *[hash_key(f"_k_{p.hub}").alias(link.parent_id_column(p)) for p in link.parents],
        "source_system_id", _load_time(loaded_at).alias("created_at"))
    if existing is not None:
        rows = rows.join(existing.select(link.id_column), link.id_column, "left_anti")
    return rows


def satellite_parent_id(model: VaultModel, table: SourceTable) -> Column:
    """The satellite parent's hash key: a hub key, or a link key for tables with no hub of their own."""
    if model.parent_kind(table.parent) == "hub":
        return hash_key(F.col(ATTR + table.parent_key_fields[0]))
    link = model.link(table.parent)
    return link_hash_key({p.hub: _key(table, model, p.hub, p.field) for p in link.parents})


def satellite_changes(changes: DataFrame, model: VaultModel, table: SourceTable) -> DataFrame:
    """Changes with a non-NULL parent, raw attribute texts and their fingerprint (``hash_diff``)."""
    parent = model.parent_id_column(table.parent)
    attrs = [ATTR + c.name for c in table.satellite.attributes]
    return (changes
            .withColumn(parent, satellite_parent_id(model, table))
            .where(F.col(parent).isNotNull())
            .withColumn("hash_diff", hash_diff([F.col(a) for a in attrs], F.col("is_deleted"))))


def satellite_latest(sat: DataFrame, parent: str) -> DataFrame:
    """Newest stored version per (parent, source) with its hash diff, to seed the next batch's change test."""
    newest = F.max_by(F.struct("version_no", "offset", "hash_diff", "effective_from"), F.col("version_no"))
    return (sat.groupBy(parent, "source_system_id").agg(newest.alias("_v"))
            .select(parent, "source_system_id", "_v.version_no", "_v.offset", "_v.hash_diff", "_v.effective_from"))


def _prior(latest: DataFrame | None, parent: str) -> DataFrame | None:
    if latest is None:
        return None
    return latest.select(parent, "source_system_id", F.col("hash_diff").alias("prior_fingerprint"),
                         F.col("version_no").alias("prior_version_no"),
                         F.col("effective_from").alias("prior_effective_from"))


def load_satellite(changes: DataFrame, model: VaultModel, table: SourceTable, latest: DataFrame | None = None,
                   history: DataFrame | None = None, loaded_at: dt.datetime | None = None, content_unique: bool = False, by: str = "type",
                   bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """New type-2 versions of a table's satellite.

    A change equal (attributes as received text and delete flag) to the previous
    change of its parent -- in this batch or stored -- adds nothing.  Each other change
    opens a version that closes the one before.  ``latest`` holds each parent's newest stored
    version (as :func:`satellite_latest` gives it).  With ``content_unique`` any content
    the parent has held before, here or in the stored ``history``, is rejected (A, B, A ends on B).
    """
    parent = model.parent_id_column(table.parent)
    keys = [parent, "source_system_id"]
    sat = satellite_changes(changes, model, table)
    prior = _prior(latest, parent)
    if content_unique:
        kept = first_occurrences(sat, keys, "offset", "hash_diff", history).drop("_b")
    else:
        kept = drop_repeats(sat, keys, "offset", "hash_diff", prior, bucket_size)
    versions = number_versions(kept, keys, "offset", "change_ts", prior, bucket_size)
    typed = [typed_value(ATTR + c.name, c, by=by).alias(c.name) for c in table.satellite.attributes]
    return versions.select(
        parent, "source_system_id", "version_no", "offset", "effective_from", "effective_to", "is_current",
        "is_deleted", *typed, _load_time(loaded_at).alias("loaded_at"), "hash_diff")


def with_validity(sat: DataFrame, parent: str) -> DataFrame:
    """Derive ``effective_to`` and ``is_current`` of stored versions from each next version.

    An equi-join on (parent, source, version_no + 1): keys are unique, so a parent
    with many versions spreads over all tasks instead of filling one window.
    """
    keys = [parent, "source_system_id"]
    base = sat.drop("effective_to", "is_current")
    nxt = base.select(*keys, (F.col("version_no") - 1).alias("version_no"),
                      F.col("effective_from").alias("effective_to"))
    out = base.join(nxt, [*keys, "version_no"], "left")
    return out.withColumn("is_current", F.col("effective_to").isNull())


def current_versions(sat: DataFrame, parent: str) -> DataFrame:
    """Open version of each parent: the one no later version follows (deleted versions included)."""
    if "is_current" in sat.columns:
        return sat.where(F.col("is_current"))
    return with_validity(sat, parent).where(F.col("is_current"))


def all_tables(model: VaultModel) -> list[str]:
    return [h.name for h in model.hubs] + [link.name for link in model.links] + \
        [s.name for s in model.satellites()]


def build_vault(changes: Mapping[str, DataFrame], model: VaultModel, existing: Mapping[str, DataFrame] | None = None,
                loaded_at: dt.datetime | None = None, only: Iterable[str] | None = None,
                by: str = "type", bucket_size: int = DEFAULT_BUCKET_SIZE, content_unique: bool = False,
                latest: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """New rows for each vault table from per-topic change sets (lazy DataFrames, one plan per table).

    ``existing`` holds stored hubs and links, and satellites where content must be unique; ``latest`` holds the newest
    stored versions of each satellite.
    """
    existing, latest = existing or {}, latest or {}
    wanted = set(only) if only is not None else set(all_tables(model))
    jobs: dict[str, Callable[[], DataFrame | None]] = {}

    def hub_job(hub: Hub) -> Callable[[], DataFrame | None]:
        def build() -> DataFrame | None:
            feed = hub_feed(changes, model, hub)
            return None if feed is None else load_hub(feed, hub, existing.get(hub.name), loaded_at)
        return build

    def link_job(link: Link) -> Callable[[], DataFrame | None]:
        def build() -> DataFrame | None:
            feed = link_feed(changes, model, link)
            return None if feed is None else load_link(feed, link, existing.get(link.name), loaded_at)
        return build

    def sat_job(table: SourceTable) -> Callable[[], DataFrame | None]:
        def build() -> DataFrame | None:
            name = table.satellite.name
            return load_satellite(changes[table.topic], model, table, latest.get(name), existing.get(name), loaded_at,
                                  content_unique, by, bucket_size)
        return build

    for hub in model.hubs:
        if hub.name in wanted:
            jobs[hub.name] = hub_job(hub)
    for link in model.links:
        if link.name in wanted:
            jobs[link.name] = link_job(link)
    for table in model.tables:
        if table.satellite.name in wanted and table.topic in changes:
            jobs[table.satellite.name] = sat_job(table)
    # Each table's plan is independent; building them concurrently overlaps driver-side analysis.
    with ThreadPoolExecutor(max_workers=8) as pool:
        built = dict(zip(jobs, pool.map(lambda job: job(), jobs.values())))
    return {name: df for name, df in built.items() if df is not None}
