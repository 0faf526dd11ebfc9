"""Layouts of the 31 tables: their columns and row grain.

CSV headers, catalog and database definitions, load validation and the flattening logic are all
derived from these declarations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum


class Kind(Enum):
    """The logical data type of a column. All values remain strings until they are cast."""

    TEXT = "text"
    INT = "int"
    BIGINT = "bigint"
    FLOAT = "float"
    BOOLEAN = "boolean"
    TIMESTAMP = "timestamp_ntz"
    JSON = "json"
    ASCII_JSON = "ascii_json"

    @property
    def is_json(self) -> bool:
        return self in (Kind.JSON, Kind.ASCII_JSON)

    @property
    def spark_type(self) -> str:
        return "string" if self is Kind.TEXT or self.is_json else self.value


class Grain(Enum):
    """The grain of a table: the part of a source record that one row represents."""

    RECORD = "the record itself"
    OBJECT = "an object inside the record"
    ELEMENT = "an element of a list inside the record"


# The path of a column whose value is the list element itself.
SELF_PATH = ""


@dataclass(frozen=True)
class Field:
    """A column definition, with the dotted path to its value in the row's source object."""

    name: str
    kind: Kind
    required: bool
    path: str


@dataclass(frozen=True)
class TableLayout:
    """A table definition. The first column always holds the id of the row's source record.

    Attributes:
        fields: the columns populated by flattening, in CSV order.
        source: the top-level key of the object or list that a child table is built from.
        having: the column that must be non-blank for a row to be emitted.
        fan_out: a column whose path leads to a list of ids, exploded to one row per id. An empty
            list produces one row with a null.
        maybe_object: a text column whose value may be an object, which is stored as compact JSON.
        unfilled: columns that exist only in the typed table and are always null.
        key: the columns expected to form a unique key. Not enforced on load.
        strict: whether to report keys of the source object that do not map to a column.
    """

    name: str
    grain: Grain
    fields: tuple[Field, ...]
    source: str | None = None
    having: str | None = None
    fan_out: str | None = None
    maybe_object: str | None = None
    unfilled: tuple[Field, ...] = ()
    key: tuple[str, ...] = ()
    strict: bool = False

    @property
    def entity(self) -> str:
        return self.name.partition("_")[0]

    @property
    def parent_column(self) -> str:
        return self.fields[0].name

    @property
    def header(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> tuple[Field, ...]:
        """All columns of the typed table."""
        return self.fields + self.unfilled

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.kind is Kind.TEXT]

    @property
    def json_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.kind.is_json]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.kind.spark_type}" for field in self.columns
        )

    @property
    def record_keys(self) -> list[str]:
        """The top-level record keys that this table is built from."""
        if self.source:
            return ["id", self.source]
        return [field.path.partition(".")[0] for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.header.index(name)]


def _parse_fields(
    columns: str, paths: Mapping[str, str] | None = None
) -> tuple[Field, ...]:
    """Parse a spec like ``"id!, year int"``. ``!`` marks a required column; the default type is text."""
    fields = []
    for column in columns.split(","):
        raw_name, _, kind = column.strip().partition(" ")
        name = raw_name.removesuffix("!")
        path = (paths or {}).get(name, name)
        fields.append(Field(name, Kind(kind or "text"), name != raw_name, path))
    return tuple(fields)


def _build_location_layout(name: str, grain: Grain, source: str) -> TableLayout:
    columns = (
        "work_id, source_id, landing_page_url, pdf_url, is_oa boolean, version, license"
    )
    return TableLayout(
        name,
        grain,
        _parse_fields(columns, {"source_id": "source.id"}),
        source,
        "source_id",
    )


def _build_link_layout(
    name: str, source: str, columns: str, target_path: str = "id"
) -> TableLayout:
    """Build an edge table layout whose second column is the id referenced by a ``source`` element."""
    target_column = _parse_fields(columns)[1].name
    return TableLayout(
        name,
        Grain.ELEMENT,
        _parse_fields(columns, {target_column: target_path}),
        source,
        target_column,
    )


def _build_yearly_counts_layout(
    entity: str, parent_column: str, keyed: bool = True
) -> TableLayout:
    return TableLayout(
        f"{entity}_counts_by_year",
        Grain.ELEMENT,
        _parse_fields(
            f"{parent_column}!, year! int, works_count int, cited_by_count int, oa_works_count int"
        ),
        source="counts_by_year",
        key=(parent_column, "year") if keyed else (),
        strict=True,
    )


_WORKS_LAYOUTS = (
    TableLayout(
        "works",
        Grain.RECORD,
        _parse_fields(
            "id!, doi, title, display_name, publication_year int, publication_date, type,"
            " cited_by_count int, is_retracted boolean, is_paratext boolean, cited_by_api_url"
        ),
        unfilled=_parse_fields("abstract_inverted_index json"),
        key=("id",),
    ),
    _build_location_layout("works_primary_locations", Grain.OBJECT, "primary_location"),
    _build_location_layout("works_locations", Grain.ELEMENT, "locations"),
    _build_location_layout("works_best_oa_locations", Grain.OBJECT, "best_oa_location"),
    TableLayout(
        "works_authorships",
        Grain.ELEMENT,
        _parse_fields(
            "work_id, author_position, author_id, institution_id, raw_affiliation_string",
            {"author_id": "author.id", "institution_id": "institutions.id"},
        ),
        source="authorships",
        having="author_id",
        fan_out="institution_id",
    ),
    TableLayout(
        "works_biblio",
        Grain.OBJECT,
        _parse_fields("work_id!, volume, issue, first_page, last_page"),
        source="biblio",
        key=("work_id",),
    ),
    _build_link_layout(
        "works_concepts", "concepts", "work_id, concept_id, score float"
    ),
    TableLayout(
        "works_ids",
        Grain.OBJECT,
        _parse_fields("work_id!, canonical, doi, mag bigint, pmid, pmcid"),
        source="ids",
        key=("work_id",),
    ),
    TableLayout(
        "works_mesh",
        Grain.ELEMENT,
        _parse_fields(
            "work_id, descriptor_ui, descriptor_name, qualifier_ui, qualifier_name,"
            " is_major_topic boolean"
        ),
        source="mesh",
    ),
    TableLayout(
        "works_open_access",
        Grain.OBJECT,
        _parse_fields(
            "work_id!, is_oa boolean, oa_status, oa_url, any_repository_has_fulltext boolean"
        ),
        source="open_access",
        key=("work_id",),
    ),
    _build_link_layout(
        "works_referenced_works",
        "referenced_works",
        "work_id, referenced_work_id",
        SELF_PATH,
    ),
    _build_link_layout(
        "works_related_works", "related_works", "work_id, related_work_id", SELF_PATH
    ),
)

_AUTHORS_LAYOUTS = (
    TableLayout(
        "authors",
        Grain.RECORD,
        _parse_fields(
            "id!, orcid, display_name, display_name_alternatives json, works_count int,"
            " cited_by_count int, last_known_institution, works_api_url,"
            " updated_date timestamp_ntz",
            {"last_known_institution": "last_known_institution.id"},
        ),
        key=("id",),
    ),
    TableLayout(
        "authors_ids",
        Grain.OBJECT,
        _parse_fields(
            "author_id!, canonical, orcid, scopus, twitter, wikipedia, mag bigint"
        ),
        source="ids",
        key=("author_id",),
        strict=True,
    ),
    _build_yearly_counts_layout("authors", "author_id"),
)

_CONCEPTS_LAYOUTS = (
    TableLayout(
        "concepts",
        Grain.RECORD,
        _parse_fields(
            "id!, wikidata, display_name, level int, description, works_count int,"
            " cited_by_count int, image_url, image_thumbnail_url, works_api_url,"
            " updated_date timestamp_ntz"
        ),
        key=("id",),
    ),
    TableLayout(
        "concepts_ids",
        Grain.OBJECT,
        _parse_fields(
            "concept_id!, canonical, wikidata, wikipedia, umls_aui json, umls_cui json, mag bigint"
        ),
        source="ids",
        key=("concept_id",),
        strict=True,
    ),
    _build_link_layout("concepts_ancestors", "ancestors", "concept_id, ancestor_id"),
    _build_link_layout(
        "concepts_related_concepts",
        "related_concepts",
        "concept_id, related_concept_id, score float",
    ),
    _build_yearly_counts_layout("concepts", "concept_id"),
)

_INSTITUTIONS_LAYOUTS = (
    # The misspelling "acroynyms" matches the snapshot and the existing table definition.
    TableLayout(
        "institutions",
        Grain.RECORD,
        _parse_fields(
            "id!, ror, display_name, country_code, type, homepage_url, image_url,"
            " image_thumbnail_url, display_name_acroynyms json, display_name_alternatives json,"
            " works_count int, cited_by_count int, works_api_url, updated_date timestamp_ntz"
        ),
        key=("id",),
    ),
    TableLayout(
        "institutions_ids",
        Grain.OBJECT,
        _parse_fields(
            "institution_id!, canonical, ror, grid, wikipedia, wikidata, mag bigint"
        ),
        source="ids",
        key=("institution_id",),
        strict=True,
    ),
    TableLayout(
        "institutions_geo",
        Grain.OBJECT,
        _parse_fields(
            "institution_id!, city, geonames_city_id, region, country_code, country,"
            " latitude float, longitude float"
        ),
        source="geo",
        key=("institution_id",),
        strict=True,
    ),
    _build_link_layout(
        "institutions_associated_institutions",
        "associated_institutions",
        "institution_id, associated_institution_id, relationship",
    ),
    _build_yearly_counts_layout("institutions", "institution_id"),
)

_PUBLISHERS_LAYOUTS = (
    TableLayout(
        "publishers",
        Grain.RECORD,
        _parse_fields(
            "id!, display_name, alternate_titles json, country_codes json, hierarchy_level int,"
            " parent_publisher, works_count int, cited_by_count int, sources_api_url,"
            " updated_date timestamp_ntz"
        ),
        maybe_object="parent_publisher",
    ),
    TableLayout(
        "publishers_ids",
        Grain.OBJECT,
        _parse_fields("publisher_id, canonical, ror, wikidata"),
        source="ids",
        strict=True,
    ),
    _build_yearly_counts_layout("publishers", "publisher_id", keyed=False),
)

_SOURCES_LAYOUTS = (
    TableLayout(
        "sources",
        Grain.RECORD,
        _parse_fields(
            "id!, issn_l, issn ascii_json, display_name, publisher, works_count int,"
            " cited_by_count int, is_oa boolean, is_in_doaj boolean, homepage_url, works_api_url,"
            " updated_date timestamp_ntz"
        ),
        key=("id",),
    ),
    TableLayout(
        "sources_ids",
        Grain.OBJECT,
        _parse_fields(
            "source_id, canonical, issn_l, issn ascii_json, mag bigint, wikidata, fatcat"
        ),
        source="ids",
    ),
    _build_yearly_counts_layout("sources", "source_id"),
)

LAYOUTS: dict[str, TableLayout] = {
    layout.name: layout
    for layout in _WORKS_LAYOUTS
    + _AUTHORS_LAYOUTS
    + _CONCEPTS_LAYOUTS
    + _INSTITUTIONS_LAYOUTS
    + _PUBLISHERS_LAYOUTS
    + _SOURCES_LAYOUTS
}

# The (table, column) pairs that users query by.
LOOKUP_COLUMNS = (
    ("concepts_ancestors", "concept_id"),
    ("concepts_related_concepts", "concept_id"),
    ("concepts_related_concepts", "related_concept_id"),
    ("works_primary_locations", "work_id"),
    ("works_locations", "work_id"),
    ("works_best_oa_locations", "work_id"),
)

# Foreign key columns by table, each mapped to the entity that it references.
FOREIGN_KEYS = {
    "works_referenced_works": {"referenced_work_id": "works"},
    "works_related_works": {"related_work_id": "works"},
    "works_authorships": {"author_id": "authors", "institution_id": "institutions"},
    "works_primary_locations": {"source_id": "sources"},
    "works_locations": {"source_id": "sources"},
    "works_best_oa_locations": {"source_id": "sources"},
    "works_concepts": {"concept_id": "concepts"},
    "authors": {"last_known_institution": "institutions"},
    "concepts_ancestors": {"ancestor_id": "concepts"},
    "concepts_related_concepts": {"related_concept_id": "concepts"},
    "institutions_associated_institutions": {
        "associated_institution_id": "institutions"
    },
    "publishers": {"parent_publisher": "publishers"},
}
