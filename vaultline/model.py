"""Declarative Data Vault model: hubs, links, satellites and the source tables that feed them.

A model is plain data.  The loaders in :mod:`vaultline.operators.vault` and the
whole-feed load in :mod:`vaultline.plans.vault_load` take it as an argument, so
any model works; :mod:`vaultline.retail` ships the retail shop's model.

Column types are short strings: ``uuid``, ``varchar(n)``, ``text``, ``inet``,
``boolean``, ``int``, ``decimal(p,s)``, ``date`` and ``timestamp``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

AUDIT_COLUMNS = ("effective_from", "effective_to", "is_current", "created_at", "updated_at", "created_by", "updated_by")


@dataclass(frozen=True)
class Column:
    name: str
    type: str

    @property
    def kind(self) -> str:
        return re.sub(r"\(.*\)", "", self.type)

    @property
    def length(self) -> int | None:
        m = re.fullmatch(r"varchar\((\d+)\)", self.type)
        return int(m.group(1)) if m else None

    @property
    def precision_scale(self) -> tuple[int, int] | None:
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", self.type)
        return (int(m.group(1)), int(m.group(2))) if m else None


@dataclass(frozen=True)
class Hub:
    """One row per business key; ``<entity>_id`` is the hash key of the business key."""

    name: str
    business_key: Column
    aliases: tuple[str, ...] = ()

    @property
    def entity(self) -> str:
        return self.name.removeprefix("hub_")

    @property
    def id_column(self) -> str:
        return f"{self.entity}_id"


@dataclass(frozen=True)
class LinkParent:
    hub: str
    field: str


@dataclass(frozen=True)
class Link:
    """A relationship between hubs; one row per combination of parent keys ever seen."""

    name: str
    parents: tuple[LinkParent, ...]

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    def parent_id_column(self, parent: LinkParent) -> str:
        return f"{parent.hub}_id"


@dataclass(frozen=True)
class Satellite:
    """Type-2 history of a parent's attributes; ``parent`` names a hub or a link."""

    name: str
    parent: str
    attributes: tuple[Column, ...]


@dataclass(frozen=True)
class SourceTable:
    """One captured source table: its topic and how its rows map onto the vault."""

    topic: str
    parent: str
    parent_key_fields: tuple[str, ...]
    satellite: Satellite
    links: tuple[Link, ...] = ()
    key_types: tuple[Column, ...] = ()

    @property
    def source_code(self) -> str:
        return self.topic.split(".")[0]

    @property
    def table(self) -> str:
        return self.topic.split(".")[2]


@dataclass(frozen=True)
class VaultModel:
    hubs: tuple[Hub, ...]
    links: tuple[Link, ...]
    tables: tuple[SourceTable, ...]
    sources: tuple[str, ...] = field(default=())

    def hub(self, name: str) -> Hub:
        return next(h for h in self.hubs if h.name == name)

    def link(self, name: str) -> Link:
        return next(link for link in self.links if link.name == name)

    def table(self, topic_or_table: str) -> SourceTable:
        return next(t for t in self.tables if topic_or_table in (t.topic, t.table))

    def satellites(self) -> tuple[Satellite, ...]:
        return tuple(t.satellite for t in self.tables)

    def topics(self) -> tuple[str, ...]:
        return tuple(t.topic for t in self.tables)

    def parent_kind(self, parent: str) -> str:
        return "hub" if any(h.name == parent for h in self.hubs) else "link"

    def parent_id_column(self, parent: str) -> str:
        if self.parent_kind(parent) == "hub":
            return self.hub(parent).id_column
        return self.link(parent).id_column

    def key_type(self, table: SourceTable, field_name: str) -> Column | None:
        return next((c for c in table.key_types if c.name == field_name), None)

    def resolve_fields(self, table: SourceTable, hub_name: str, configured: str) -> tuple[str, ...]:
        """Configured field first, then the hub's other aliases in their priority order."""
        hub = self.hub(hub_name)
        return (configured,) + tuple(a for a in hub.aliases if a != configured)

    def read_fields(self, table: SourceTable) -> tuple[str, ...]:
        """Every image field a table's load reads: keys, link parents with aliases, attributes."""
        names: list[str] = list(table.parent_key_fields)
        for link in table.links:
            for p in link.parents:
                names.extend(self.resolve_fields(table, p.hub, p.field))
        names.extend(c.name for c in table.satellite.attributes)
        seen: dict[str, None] = {}
        for n in names:
            seen.setdefault(n, None)
        return tuple(seen)
