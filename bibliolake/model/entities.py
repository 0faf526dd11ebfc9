"""The six entity types in a snapshot and their read schemas.

Every leaf field is read as a string and cast later, so quoted and unquoted numbers are treated
alike and invalid values can be reported verbatim. Objects whose key set matters are read as maps,
because a struct cannot distinguish ``{}`` from ``{"volume": null}`` or expose undeclared keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from bibliolake.model.layouts import LAYOUTS, TableLayout

# The column holding the catalogue's canonical id in the six ids tables, and its default record key.
CANONICAL_ID_KEY = "canonical"


class KeepPolicy(Enum):
    """Filtering and deduplication policy that selects which records are written to the tables."""

    ALL = "every record"
    IDENTIFIED = "every record that has an id"
    FIRST = "the first record of each id in file order"


@dataclass(frozen=True, eq=False)
class Entity:
    """An entity type and the settings used to read its records.

    Attributes:
        nested: the Spark types of the top-level keys that are not read as strings.
        former_keys: legacy key names, used as a fallback when the current key is absent.
        id_key: the key inside ``ids`` that holds the catalogue's canonical id.
    """

    name: str
    keep: KeepPolicy
    nested: Mapping[str, str]
    former_keys: Mapping[str, str] = field(default_factory=dict)
    id_key: str = CANONICAL_ID_KEY

    @property
    def singular(self) -> str:
        return self.name.removesuffix("s")

    @property
    def layouts(self) -> list[TableLayout]:
        """The entity's table layouts, with the root table first."""
        return [layout for layout in LAYOUTS.values() if layout.entity == self.name]

    def type_of(self, key: str) -> str:
        return self.nested.get(key, "string")

    def with_id_key(self, id_key: str) -> Entity:
        return replace(self, id_key=id_key)


def record_keys(layouts: Iterable[TableLayout]) -> list[str]:
    """Return the distinct top-level keys needed to populate ``layouts``."""
    return list(dict.fromkeys(key for layout in layouts for key in layout.record_keys))


_OBJECT_TYPE = "map<string, string>"
_LINK_TYPE = "struct<id: string>"
_SCORED_LINKS_TYPE = "array<struct<id: string, score: string>>"
_LOCATION_TYPE = (
    f"struct<source: {_LINK_TYPE}, landing_page_url: string, pdf_url: string, is_oa: string,"
    " version: string, license: string>"
)
_IDS_AND_COUNTS_TYPES = {
    "ids": _OBJECT_TYPE,
    "counts_by_year": f"array<{_OBJECT_TYPE}>",
}

WORKS = Entity(
    "works",
    KeepPolicy.ALL,
    {
        "primary_location": _LOCATION_TYPE,
        "locations": f"array<{_LOCATION_TYPE}>",
        "best_oa_location": _LOCATION_TYPE,
        "authorships": (
            "array<struct<author_position: string,"
            " author: struct<id: string, display_name: string>,"
            f" institutions: array<{_LINK_TYPE}>, raw_affiliation_string: string>>"
        ),
        "biblio": _OBJECT_TYPE,
        "concepts": _SCORED_LINKS_TYPE,
        "ids": _OBJECT_TYPE,
        "mesh": (
            "array<struct<descriptor_ui: string, descriptor_name: string, qualifier_ui: string,"
            " qualifier_name: string, is_major_topic: string>>"
        ),
        "open_access": _OBJECT_TYPE,
        "referenced_works": "array<string>",
        "related_works": "array<string>",
        "abstract_inverted_index": "map<string, array<string>>",
    },
)
AUTHORS = Entity(
    "authors",
    KeepPolicy.IDENTIFIED,
    {**_IDS_AND_COUNTS_TYPES, "last_known_institution": _LINK_TYPE},
)
CONCEPTS = Entity(
    "concepts",
    KeepPolicy.FIRST,
    {
        **_IDS_AND_COUNTS_TYPES,
        "ancestors": f"array<{_LINK_TYPE}>",
        "related_concepts": _SCORED_LINKS_TYPE,
    },
)
INSTITUTIONS = Entity(
    "institutions",
    KeepPolicy.FIRST,
    {
        **_IDS_AND_COUNTS_TYPES,
        "geo": _OBJECT_TYPE,
        "associated_institutions": "array<struct<id: string, relationship: string>>",
    },
    former_keys={"associated_institutions": "associated_insitutions"},
)
PUBLISHERS = Entity("publishers", KeepPolicy.FIRST, _IDS_AND_COUNTS_TYPES)
SOURCES = Entity("sources", KeepPolicy.FIRST, _IDS_AND_COUNTS_TYPES)

# For input that mixes several entities: declares the keys that have the same type wherever they occur.
MIXED = Entity("mixed", KeepPolicy.ALL, _IDS_AND_COUNTS_TYPES)

OTHER_ENTITIES = (AUTHORS, CONCEPTS, INSTITUTIONS, PUBLISHERS, SOURCES)
ENTITIES = {entity.name: entity for entity in (WORKS, *OTHER_ENTITIES)}
