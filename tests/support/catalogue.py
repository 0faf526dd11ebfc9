"""Generate a small synthetic catalogue with frequent data quality issues of every kind."""

from __future__ import annotations

import csv
import io
import json
import random
from pathlib import Path

from bibliolake.model.layouts import LAYOUTS, Field, Kind
from tests.support.builders import data_file_path, write_archive

EDGE_CASE_STRINGS = (
    "plain",
    " padded ",
    'a "quoted" word',
    '"',
    "comma, inside",
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "tab\tstop",
    "#hash",
    "Zoë 𝛼 中",
    "NULL",
    "\\N",
    "${name}",
)

_MISSING = object()
_DAYS = ("2023-01-09", "2023-03-30", "2023-06-08", "2023-08-27")
_INVALID_RECORDS = (
    "",
    " \t",
    "null",
    "[{}]",
    "7",
    "{'id': 'W1'}",
    '{"id": "W1"',
    '{"id": "W1"} x',
)
_UPDATE_TIMESTAMPS = (
    *(
        "2023-01-01",
        "2023-01-01T00:00:00",
        "2023-01-01T05:00:00.25",
        "2023-01-01 09:30:00",
    ),
    *(
        "2023-03-02T10:00:00+09:00",
        "2023-03-02T09:00:00Z",
        "2023-07-07",
        "2023-02-30",
        "soon",
    ),
)
_VALID_VALUES_BY_KIND = {
    Kind.TEXT: EDGE_CASE_STRINGS,
    Kind.INT: ("0", "-7", " 2020 ", "+3"),
    Kind.BIGINT: ("3000000000", "1"),
    Kind.FLOAT: ("0.5", "1e-3", "-2"),
    Kind.BOOLEAN: ("True", "f", "ON", "0"),
    Kind.TIMESTAMP: ("2023-01-01", "2023-01-01T05:06:07.123456"),
    Kind.JSON: ("null", '["a, b", "Zoë"]', "[]"),
    Kind.ASCII_JSON: ("null", '["\\u00e9"]'),
}


class _CatalogueGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def spoil(self, value, *replacements):
        """Return ``value`` 85% of the time, else ``_MISSING``, None or one of ``replacements``."""
        return (
            value
            if self.random.random() < 0.85
            else self.pick(_MISSING, None, *replacements)
        )

    def object(self, **fields):
        return {key: value for key, value in fields.items() if value is not _MISSING}

    def part(self, **fields):
        return self.spoil(self.object(**fields), {}, {"surprise": None})

    def list(self, make_element, max_length: int = 4):
        elements = [make_element() for _ in range(self.random.randint(0, max_length))]
        return self.spoil([None if item is _MISSING else item for item in elements])

    def id(self, prefix: str, count: int):
        number = int(count * self.random.random() ** 1.5)
        return self.spoil(
            f"{prefix}{number}", "", " ", f"{prefix.lower()}{number}", f"{prefix}x"
        )

    def text(self):
        return self.spoil(self.pick(*EDGE_CASE_STRINGS), "", 12, True)

    def number(self, low: int = 0, high: int = 12):
        value = self.random.randint(low, high)
        return self.spoil(
            value, str(value), f" {value} ", float(value), "n.d.", 3000000000, ""
        )

    def flag(self, probability: float = 0.5):
        return self.spoil(self.random.random() < probability, "No", "maybe")

    def record(self, prefix: str, count: int, **fields):
        updated_date = self.spoil(self.pick(*_UPDATE_TIMESTAMPS))
        return self.object(
            id=self.id(prefix, count), updated_date=updated_date, **fields
        )

    def entity(self, prefix: str, count: int, ids: dict, **fields):
        def make_year_counts():
            return self.part(
                year=self.number(2018, 2023), works_count=self.number(0, 3)
            )

        return self.record(
            prefix,
            count,
            display_name=self.text(),
            works_count=self.number(),
            counts_by_year=self.list(make_year_counts, 6),
            ids=self.part(canonical=self.text(), mag=self.number(), **ids),
            **fields,
        )

    def location(self):
        source = self.part(id=self.id("S", 8))
        return self.part(source=source, pdf_url=self.text(), is_oa=self.flag())

    def authorship(self, n_authors: int):
        return self.part(
            author_position=self.pick("first", "last"),
            author=self.part(id=self.id("A", n_authors), display_name=self.text()),
            institutions=self.list(lambda: self.part(id=self.id("I", 22))),
            raw_affiliation_string=self.text(),
        )

    def tag(self):
        return self.part(
            id=self.id("C", 18), score=self.spoil(self.pick(0, 0.5, 0.25), "high")
        )

    def work(self):
        is_large = self.random.random() < 0.06
        common_references = [f"W{number}" for number in self.random.sample(range(9), 6)]
        references = self.list(lambda: self.id("W", 170), 300 if is_large else 7)
        return self.record(
            "W",
            160,
            title=self.text(),
            doi=self.spoil(f"{self.pick('', 'doi:')}10.1/{self.id('Q', 900)} ", "none"),
            type=self.spoil(self.pick("article", "book")),
            publication_year=self.number(2018, 2022),
            cited_by_count=self.number(),
            is_retracted=self.flag(0.03),
            primary_location=self.location(),
            best_oa_location=self.location(),
            locations=self.list(self.location),
            authorships=self.list(lambda: self.authorship(220), 300 if is_large else 3),
            concepts=self.list(self.tag),
            mesh=self.list(
                lambda: self.part(
                    descriptor_ui=self.id("D", 9), is_major_topic=self.flag()
                )
            ),
            biblio=self.part(volume=self.text(), work_id="not this one"),
            ids=self.part(mag=self.number(0, 900), pmid=self.id("M", 900)),
            open_access=self.part(
                is_oa=self.flag(), oa_status=self.pick("gold", "green", "Gold")
            ),
            referenced_works=self.pick(
                references, references, references, common_references
            ),
            related_works=self.list(lambda: self.id("W", 170)),
            abstract_inverted_index=self.part(the=self.list(self.number), Zoë=[3]),
        )

    def author(self):
        return self.entity(
            "A",
            25,
            {"author_id": "known key"},
            display_name_alternatives=self.list(self.text),
            last_known_institution=self.part(id=self.id("I", 3)),
        )

    def concept(self):
        return self.entity(
            "C",
            16,
            {"umls_cui": self.list(self.text)},
            level=self.number(0, 2),
            ancestors=self.list(self.tag, 2),
            related_concepts=self.list(self.tag),
        )

    def institution(self):
        def make_association():
            return self.part(
                id=self.id("I", 22), relationship=self.pick("parent", "child", "")
            )

        return self.entity(
            "I",
            20,
            {},
            country_code=self.id("X", 6),
            display_name_acroynyms=self.list(self.text),
            geo=self.part(
                latitude=self.number(-95, 95), longitude=self.number(-185, 185)
            ),
            associated_institutions=self.pick(
                _MISSING, self.list(make_association), self.list(make_association)
            ),
            associated_insitutions=self.pick(_MISSING, self.list(make_association)),
        )

    def publisher(self):
        parent = self.pick(self.id("P", 16), self.part(id=self.id("P", 16)))
        titles = self.list(self.text)
        return self.entity(
            "P", 14, {}, parent_publisher=parent, alternate_titles=titles
        )

    def source(self):
        issn = self.list(self.text)
        return self.entity("S", 7, {"issn": issn}, issn=issn, publisher=self.text())

    def line(self, factory) -> str:
        if self.random.random() < 0.06:
            return self.pick(*_INVALID_RECORDS)
        separators = self.pick((",", ":"), (", ", ": "))
        text = json.dumps(
            factory(), separators=separators, ensure_ascii=self.pick(True, False)
        )
        return self.pick(text, text, f" {text}\t")

    def snapshot(self) -> dict[str, list[str]]:
        factories = (
            self.work,
            self.author,
            self.concept,
            self.institution,
            self.publisher,
        )
        files = {}
        for factory in (*factories, self.source):
            for day in _DAYS:
                lines = [
                    self.line(factory)
                    for _ in range(70 if factory == self.work else 25)
                ]
                files[data_file_path(f"{factory.__name__}s", day)] = lines + lines[:3]
        root_concepts = [
            json.dumps({"id": f"C{number}", "level": 0}) for number in (0, 1, 2)
        ]
        return files | {data_file_path("concepts"): root_concepts}

    def csv_field(self, field: Field) -> str:
        return self.pick(
            *_VALID_VALUES_BY_KIND[field.kind], *([] if field.required else [""])
        )

    def csv_record(self, fields: tuple[Field, ...]) -> str:
        values = [self.csv_field(field) for field in fields]
        if self.random.random() < 0.1:
            values[self.random.randrange(len(values))] = self.pick("", "2020.0", "{x")
        if self.random.random() < 0.03:
            values = self.pick(values[:-1], [*values, ""], [])
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    def csv_files(self) -> dict[str, list[str]]:
        files = {
            f"{name}{shard}.csv.gz": [
                self.pick(",".join(layout.header), "wrong,names"),
                *(
                    self.csv_record(layout.fields)
                    for _ in range(self.random.randint(0, 5))
                ),
            ]
            for name, layout in LAYOUTS.items()
            for shard in (("_0", "_10", "_") if name.startswith("works") else ("",))
        }
        files["works_related_works_3.csv.gz"] = ["a,b", "W1,W2", 'W1,"never closed']
        unmatched_names = (
            "Works.csv.gz",
            "works_0_2.csv.gz",
            "works_0.gz",
            "works_0.csv.gz.tmp",
        )
        return files | dict.fromkeys(unmatched_names, ["id", "W1"])

    def migrated(self, files: dict[str, list[str]]) -> dict[str, list[str]]:
        """Simulate migrating each file: keep it, drop or duplicate a record, or regenerate it."""
        regenerated = self.csv_files()
        return {
            name: self.pick(
                records,
                records[:1] + records[2:],
                records + records[1:2],
                regenerated[name],
            )
            for name, records in files.items()
        }


def write_edge_case_archive(archive_dir: Path, seed: int = 1) -> str:
    generator = _CatalogueGenerator(seed)
    lookup_ids = [
        None,
        "",
        " ",
        "w1",
        "W1",
        "W1",
        "W2",
        "W30",
        "C0",
        "C3",
        "Cx",
        "it's ${x}",
    ]
    requests = [
        (request_id, entity_id) for request_id in (1, 2) for entity_id in lookup_ids
    ]
    files = generator.snapshot()
    csv_files = generator.csv_files()
    return write_archive(
        archive_dir, files, csv_files, requests, generator.migrated(csv_files)
    )
