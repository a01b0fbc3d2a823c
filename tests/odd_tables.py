"""Generate a full set of input tables by randomly sampling small pools of edge-case values.

All data is synthetic, and much of it is deliberately malformed. Small pools make otherwise rare
cases common: entities with multiple types, literals that equal IDs, cycles and ties.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from entityforge import vocabulary as v
from entityforge.sources.tables import SCHEMAS
from tests.building import dump_line

XSD = "http://std.example/2001/XMLSchema#"
IDS = [f"m.{i:02x}" for i in range(60)]
TYPES = [
    v.BOOK,
    v.BOOK,
    v.EDITION,
    v.AUTHOR,
    v.GENRE,
    v.FILM,
    "note.notebook",
    "music.album",
]
WORDS = "the the the of of a grade upgrade Martha mart marhta drödré ÉTÉ 1999 2004 10 x ｚ".split()
TEXTS = [
    *(
        "",
        " ",
        "?!",
        "null",
        "Eden",
        "Eden@en",
        "[a@en]",
        '{"k": []}',
        "a, b: 'c'",
        "📚",
        "Ｚ",
    ),
    *('say "grade" \\ now', "tab\there", "Grade 1\n", "two\r\nlines"),
    *("a@b.example. ^^<x>", "\\u0041", "e\u0301te", "x\u200b\xa0y"),
    *("see book.author", "book.book", "a book.book_edition", v.NAMESPACE),
]
DATES = "1999 1999-02 1999-02-29 2000-02-29 0000 0001-01-01 1582-10-10 -0044 2004-13 20041".split()
ISBNS = [
    "9780306406157",
    "978-0-306 40615-7",
    "9780306406158",
    "0000000000000",
    "97803064",
    "",
]
LINK_PREDICATES = [
    *(v.BOOK_AUTHOR, v.BOOK_GENRE, v.BOOK_EDITIONS, v.EDITION_OF, v.WORKS_WRITTEN),
    *(v.INFLUENCED_BY, v.GENRE_PARENT, v.REPLACED_BY, v.DIRECTED_BY, v.ADAPTED_FROM),
]
TEXT_PREDICATES = [v.NAME, v.NAME, v.ALIAS, v.DESCRIPTION]
EXTERNAL_PREDICATES = [
    "http://std.example/2000/01/label",
    "http://rdf.graph.example/key/a",
    ".x",
    "7",
]
FIELDS = [
    v.NAME,
    v.NAME,
    v.DESCRIPTION,
    v.DESCRIPTION,
    v.BOOK_AUTHOR,
    v.BOOK_GENRE,
    v.ID_FIELD,
]
PATTERNS = [
    None,
    "",
    "grade",
    "^the",
    "1$",
    "(of",
    "[a",
    "a.b",
    "Martha|x",
    "mart?",
    r"\.",
    "[$]",
]
MALFORMED_RECORDS = [
    *(
        "",
        "{}",
        "[]",
        '{"m.01": null}',
        '{"m.01": {}, "m.02": {}}',
        '{"m.01": {"p": "x"}}',
    ),
    *('{"m.01": {"p": [1]}}', '{"m.01": {"p": [null]}}', '{"m.01": {"p": [[["x"]]]}}'),
    *('{"m.01": {"p": [{"q": "x"}]}}', '{"m.01": {"p": ["x" "y"]}}'),
    *('{"m.01": {}} x', '{"m.01": {'),
]
START = datetime(2024, 3, 4, tzinfo=UTC)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class EdgeCaseTables(Random):
    """Random test data generator. Each table has a method of the same name that returns its rows."""

    def words(self) -> str:
        return " ".join(self.choices(WORDS, k=self.choice([1, 1, 2, 3, 12])))

    def text(self) -> str:
        return self.choice(TEXTS) if self.random() < 0.3 else self.words()

    def texts(self) -> list[str]:
        return [
            self.text() + self.choice(["", "@en"]) for _ in range(self.randrange(3))
        ]

    def search(self) -> tuple:
        text = self.choice(
            [self.text(), f'"{self.text()}"', f'"{self.words()}"', self.words()]
        )
        query_text = self.choice(
            [None, '"', '"the', text, text, text, text, text, text, text]
        )
        return self.choice([*FIELDS, None, "title"]), query_text

    def minutes(self, *choices: int) -> timedelta:
        return timedelta(minutes=self.choice(choices))

    def triple(self) -> tuple:
        subject = self.choice(IDS)
        predicate, value, kind = self.choice(
            [
                *[(v.TYPE, self.choice(TYPES), v.LINK)] * 2,
                *[(self.choice(LINK_PREDICATES), self.choice([*IDS, "m.gone"]), v.LINK)]
                * 4,
                *[(self.choice(TEXT_PREDICATES), self.text(), v.LITERAL)] * 4,
                (
                    self.choice([v.FIRST_PUBLISHED, v.EDITION_DATE]),
                    self.choice(DATES),
                    v.LITERAL,
                ),
                (
                    self.choice([v.ISBN13, v.RELEASE_DATE, *EXTERNAL_PREDICATES]),
                    self.choice(ISBNS),
                    v.LITERAL,
                ),
            ]
        )
        if self.random() < 0.03:
            return self.choice(TYPES[:3]), v.INSTANCE, subject, v.LINK, None, None
        if self.random() < 0.08:
            kind = v.LITERAL if kind == v.LINK else v.LINK
        lang = self.choice(
            ["en", "en", "en", "en-GB", "de", None] + [None] * 30 * (kind == v.LINK)
        )
        datatype = (
            XSD + self.choice(["date", "gYear", "dateTime"]) if value in DATES else None
        )
        return subject, predicate, value, kind, lang, datatype

    def triples(self) -> list[tuple]:
        rows = [self.triple() for _ in range(1100)]
        return rows + self.choices(rows, k=100)

    def dump_lines(self) -> list[tuple]:
        lines = [
            dump_line(triple, ascii_only=self.random() < 0.5)
            for triple in self.triples()
        ]
        lines = [line for line in lines if "\n" not in line]
        for line in self.sample(lines, 40):
            position = self.randrange(len(line))
            replacement = self.choice(["", "\t", '"', "\\", " ", "\\'"])
            lines.append(line[:position] + replacement + line[position + 1 :])
        lines += ["", "# comment", "\t\t\t", "\t\t\t."]
        line_numbers = self.sample(range(-5, 10_000), len(lines))
        files = ["dump-0", "dump-1", "0007", "a b+c%20/d.txt", "_hidden", ""]
        return [
            (n, self.choice(files), line)
            for n, line in zip(line_numbers, lines, strict=True)
        ]

    def triple_changes(self) -> list[tuple]:
        candidate_triples = self.triples()[:40] + [self.triple() for _ in range(40)]
        rows = []
        for _ in range(200):
            event_time = START + self.minutes(0, 1, 2)
            operation = self.choice(["add", "add", "remove", "remove", "ADD", None])
            arrival_time = event_time + self.minutes(-5, 0, 90, 9000)
            rows.append(
                (
                    self.randrange(2),
                    event_time,
                    arrival_time,
                    operation,
                    *self.choice(candidate_triples),
                )
            )
        return rows

    def record_lines(self) -> list[tuple]:
        def generate_value() -> str | list | dict:
            edition = {
                name: self.texts() for name in self.sample([v.NAME, v.ISBN13, "id"], 2)
            }
            return self.choice(
                [self.text(), self.text() + "@en", self.texts(), edition, {}]
            )

        def generate_properties() -> dict:
            names = self.sample([*FIELDS, v.BOOK_EDITIONS], self.randrange(6))
            return {
                name: [generate_value() for _ in range(self.randrange(4))]
                for name in names
            }

        lines = [
            json.dumps({self.choice(IDS[20:]): generate_properties()})
            for _ in range(90)
        ]
        lines += [*MALFORMED_RECORDS, '{"?": {}}', ' { "m.x@en" : { } } ']
        self.shuffle(lines)
        return [
            (i, self.choice(["r-0", "r 1", "r%2*"]), line)
            for i, line in enumerate(lines)
        ]

    def legacy_records(self) -> list[tuple]:
        def generate_edition() -> str:
            names = self.sample([v.NAME, v.ISBN13, "None"], self.randint(1, 2))
            return "[" + ", ".join(f"{name!r}:{self.texts()!r}" for name in names) + "]"

        lines = [
            repr(
                {
                    book_id: {
                        v.NAME: self.texts(),
                        v.BOOK_EDITIONS: [generate_edition(), self.text()],
                    }
                }
            )
            for book_id in self.choices(IDS, k=80)
        ]
        lines += [line[:-3] for line in lines[:5]] + [
            "",
            "{}",
            "{'m.01': {}}",
            "print('x')",
        ]
        return [(i, "old", line) for i, line in enumerate(lines)]

    def field_values(self) -> list[tuple]:
        keys = {
            (self.choice(IDS[:45]), self.choice(FIELDS), self.randrange(4))
            for _ in range(500)
        }
        keys |= {
            (IDS[0], v.NAME, value_index) for value_index in (-7, 5000, 2_000_000_000)
        }
        rows = [(*key, self.choice([None, *[self.text()] * 9])) for key in sorted(keys)]
        return [*rows, *self.choices(rows, k=50), ("m.void", "title", 0, None)]

    def saved_searches(self) -> list[tuple]:
        return [(query_id, *self.search()) for query_id in range(80)]

    def query_strings(self) -> list[tuple]:
        return self.saved_searches()

    def search_clauses(self) -> list[tuple]:
        def generate_clause(query_id: int) -> tuple:
            advanced_types = [
                "wildcard",
                "regex",
                "fuzzy",
                "range",
                "near",
                "near",
                "phrase",
            ]
            clause_type = self.choice(
                ["term"] * 4 + ["all"] + advanced_types * (query_id % 2)
            )
            term_pool = {
                "wildcard": [
                    "*",
                    "*grade",
                    "MAR*",
                    "?",
                    "t.e",
                    "dr?dr?",
                    "m%",
                    "\\",
                    "[*",
                    None,
                ],
                "regex": PATTERNS,
            }.get(clause_type, [*WORDS, None, "", "of a", "it's"])
            return (
                *(
                    query_id,
                    self.choice(["must", "should", "should", "must_not"]),
                    clause_type,
                ),
                *(
                    self.choice([*FIELDS, None]),
                    self.choice(term_pool),
                    self.choice([*WORDS, None]),
                ),
                *(
                    self.choice([None, -1, 0, 1, 2, 5]),
                    self.choice([None, 0.0, 0.5, 2.0, -1.0]),
                ),
            )

        return [
            (clause_id, *generate_clause(self.randrange(120)))
            for clause_id in range(260)
        ]

    def name_patterns(self) -> list[tuple]:
        return [
            (pattern_id, pattern, pattern)
            for pattern_id, pattern in enumerate(PATTERNS)
        ]

    def search_log(self) -> list[tuple]:
        rows = []
        for event_id in range(300):
            event_time = (
                START + self.minutes(*range(0, 6000, 30)) + self.minutes(0, 0, 0, 1)
            )
            arrival_time = event_time + self.minutes(0, 0, 0, 59, 60, 61, 5000, -9000)
            field, text = self.search()
            text = self.choice([text, text, "matrha gräde qq"])
            clicked_id = self.choice([*IDS, *[None] * 30])
            rows.append(
                (
                    event_id,
                    self.choice([None, 1, 1, 2]),
                    event_time,
                    arrival_time,
                    field,
                    text,
                    clicked_id,
                )
            )
        return rows + self.choices(rows, k=40)

    def relevance_labels(self) -> list[tuple]:
        grades = [None, 0, 0, 1, 3]
        return [
            (i, self.randrange(85), self.choice(IDS), self.choice(grades))
            for i in range(1200)
        ]

    def documents(self) -> list[tuple]:
        return [(0, None), *((doc_id, self.text()) for doc_id in range(1, 60))]


def write_table(output_dir: Path, table_name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    for table_name in SCHEMAS:
        write_table(output_dir, table_name, getattr(EdgeCaseTables(seed), table_name)())
