"""Small edge-case input tables with frequent ties, duplicates, nulls and corrupt values.

All values, including the deliberately corrupted ones, are synthetic. They are sampled from low-cardinality
sets so that rows collide on keys, timestamps and bounding box edges.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.schemas import INPUT_SCHEMAS
from tests.made_files import make_bitmap, jpeg, pdf, png

SCHEMAS = INPUT_SCHEMAS | {
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
}
NAMES = ["New", "York", "Bank", "of", "Łódź", "𠀀", "7", "Act"]
WORDS = [
    *NAMES,
    *("good", "GOOD", "bad", "flat", "not", "very", "42", "٣", "4th"),
    *(
        "reading",
        "readings",
        "rewding",
        "𠀀York",
        "café",
        "t_end",
        "RT",
        "@bob",
        "http://a.example/#x",
    ),
]
SEPARATORS = [
    " ",
    " ",
    " ",
    " ",
    "\n",
    ", ",
    "-",
    " 😀",
    "\f",
    '"',
    "{",
    "] ",
    " ",
    "\\",
    ":",
]
ENTITIES = [
    "",
    "--",
    "York",
    "york",
    "New York",
    "New,York",
    "New Yorks",
    "New Yorké",
    "Mew Yorké",
    "😀",
    "￮",
    "7",
]
CATEGORIES = ["GPE", "ORG", "CARDINAL"]
FILE_NAMES = [
    None,
    "",
    "a.pdf",
    "A.PDF",
    "a b.pdf",
    "a/b.pdf",
    ".pdf",
    "pdf",
    "a.pdf\n",
    "ä ﬁ②.png",
    "x.jpeg",
    "x.jpg",
    "文.PNG",
]
FILES = [
    None,
    b"",
    b"text",
    pdf((612, 792), (595, 842)),
    pdf((9, 9))[:-9],
    png(make_bitmap(9, 30, (1, 2, 5, 6))),
    jpeg(640, 480),
]
BAD_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b'"x"',
    b"[]",
    b'[{"id": "a"}]',
    b"\xff\xfe",
    b'{"id": "\xff"}',
    b"{} x",
    b"{'id': 'a'}",
]
DOCUMENTS = [f"{i:032x}" for i in range(14)]
ARTICLES = [f"a{i:031x}" for i in range(60)]
HOSTS = ["https://one.example", "http://two.example:8080"]
TIMES = [datetime(2024, 3, day) for day in (10, 11, 16, 17, 25)]
DELAYS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 0, 10, 60, 120, 150)
    for micros in (0, 0, 1, -1)
]


class RowGenerator:
    """Generates rows for each table as tuples in schema order."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def time(self) -> datetime:
        return self.pick(TIMES) + self.pick(DELAYS)

    def text(self, max_words: int = 14, words: list[str] = WORDS) -> str:
        text = "".join(
            self.pick(SEPARATORS) + self.pick(words)
            for _ in range(self.random.randint(0, max_words))
        )
        return self.pick([text, text[1:]])

    def box(self) -> tuple[float, ...]:
        x = self.pick([-30, 0, 20, 100, 120, 580])
        y = self.pick([-10, 0, 20, 241, 256, 20_000])
        width = self.pick([-20, 0, 80, 100, 100, 200])
        height = self.pick([-10, 0, 15, 250, 300])
        return x, y, x + width, y + height

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def uploads(self):
        ids = DOCUMENTS[2:] + [f"f{i:031x}" for i in range(150)]
        return [
            (doc_id, self.time(), self.pick(FILE_NAMES), self.pick(FILES))
            for doc_id in ids
        ]

    def detections(self):
        scores = [None, float("nan"), 0.0, 0.25, 0.5, 0.75, 0.75, 0.8, 0.8, 1.0]
        block_keys = [
            (doc_id, page, block)
            for doc_id in DOCUMENTS[1:]
            for page in (0, 2)
            for block in range(self.pick([0, 4, 40]))
        ]
        return self.with_repeats(
            [
                (
                    *key,
                    600,
                    800,
                    *self.box(),
                    self.maybe(self.random.randint(-1, 5)),
                    self.pick(scores),
                )
                for key in block_keys
            ]
        )

    def ocr_words(self):
        def make_word(index: int) -> tuple:
            x = self.pick([-50, -20, 0, 20, 99, 100, 120, 140])
            y = self.pick([-10, 0, 15, 30, 255, 256, 271, 20_010])
            bbox = x - 5, y - 5, x + self.pick([5, 6]), y + self.pick([4, 5])
            text = self.maybe(self.pick(WORDS + ["", " "]))
            confidence = self.maybe(self.random.randint(0, 100))
            return index // 4, *bbox, text, confidence

        return self.with_repeats(
            [
                (doc_id, page, n, *make_word(n))
                for doc_id in DOCUMENTS[:-1]
                for page in (0, 1, 2)
                for n in range(30)
            ]
        )

    def text_blocks(self):
        return [
            (
                f"{self.random.getrandbits(128):032x}",
                self.maybe(self.pick(DOCUMENTS[:6])),
                self.maybe(self.pick([0, 1, 5, 10])),
                self.maybe(self.random.randrange(12)),
                self.maybe(
                    self.pick(
                        [self.box(), self.box(), tuple(map(self.maybe, self.box()))]
                    )
                ),
                self.maybe(self.text() + self.pick(["", "\n\f", " \t\r"])),
                self.maybe(self.pick(["Text", "Title", "List"])),
                self.maybe(self.random.random()),
                self.maybe(self.pick([True, False])),
                self.maybe(self.time()),
            )
            for _ in range(300)
        ]

    def html(self) -> str:
        def make_list_item() -> str:
            href = self.pick(
                ["/1", " /2\n", "/3?a=1&amp;b=2", f"{HOSTS[0]}/1", "/dead"]
            )
            inner_html = self.pick(
                [
                    f'<a href="{href}">x</a>',
                    f"<b><A HREF='{href}'>x</A>",
                    '<a name="n">x</a><a href="/1">y</a>',
                    "x",
                ]
            )
            entity_id = self.pick(["a|most-popular-read-1"] * 5 + ["Most-Popular-Read"])
            return f'<li data-entityid="{entity_id}">{inner_html}</li>'

        title = self.pick(
            [
                "",
                '<h1 id="main-heading"> A &amp; B</h1>',
                '<h1 id="x-main-heading"></h1><h1 id="main-heading">C</h1>',
            ]
        )
        wrap = '<div class="a RichTextContainer" title="a>b">{}</div>'.format
        body = self.pick(
            [
                wrap("bare"),
                wrap("<p>not <b>good"),
                wrap("x" + wrap("<P>very<br> bad</P>")) + "<!-- <p>no -->",
            ]
        )
        items = "".join(make_list_item() for _ in range(self.pick([0, 2, 4, 30])))
        return (
            f"<html><script>'<h1 id=main-heading>'</script><ol>{items}</ol><article>{title}{body}"
            + self.pick(["</article>", "<a hr"])
        )

    def page_fetches(self):
        def make_fetch(fetch_id: int) -> tuple:
            kind = self.pick(["front", "story", "story"])
            url = self.pick(HOSTS) + self.pick(
                ["/news"] if kind == "front" else ["/1", "/2", "/3?a=1&b=2", "/4"]
            )
            status = self.maybe(self.pick([200, 200, 200, 404, 503]))
            return (
                fetch_id,
                self.random.randrange(12),
                kind,
                url,
                self.time(),
                status,
                self.maybe(self.html()),
            )

        return self.with_repeats([make_fetch(i) for i in range(200)])

    def articles(self):
        links = [f"{host}/{i}" for host in HOSTS for i in (1, 2, 9)]
        texts = [None, "", "not good", self.text(60), self.text(60)]
        titles = [None, "", " A & B", "bad York"]
        return [
            (
                article_id,
                self.maybe(self.pick(links)),
                self.pick(titles),
                self.pick(texts),
                self.maybe(False),
                self.maybe(self.time()),
            )
            for article_id in self.random.sample(ARTICLES, 55)
        ]

    def topic_records(self):
        def make_record(index: int) -> tuple:
            messages = {
                "new-document": {
                    "filename": self.pick(FILE_NAMES),
                    "docId": self.pick(DOCUMENTS),
                },
                "processed-document": {"docId": self.pick(DOCUMENTS[4:] + ARTICLES)},
                "ner-finished": {
                    "docID": self.pick(DOCUMENTS),
                    "entity": self.pick(ENTITIES[:4] + ["é"]),
                    "category": self.pick(["GPE", ""]),
                },
                "sentiment-ready": {"id": self.pick(ARTICLES), "content": self.text()},
                "sentiment-finished": {
                    "polarity": self.pick([-0.5, 0, 0.0, -0.0, 1e-3]),
                    "subjectivity": self.pick([1, 1.0]),
                },
                "other/topic": {},
            }
            topic = self.pick([*messages, "ner-finished", "ner-finished"])
            fields = (
                self.pick(
                    [{}, {}, {"Entity": {"id": [1]}, "docid": "x", "subjectivity": 0.5}]
                )
                | messages[topic]
            )
            value = json.dumps(
                {
                    name: self.maybe(value)
                    for name, value in fields.items()
                    if self.maybe(name)
                },
                ensure_ascii=index % 2,
            ).encode()
            value = self.pick(
                [value] * 12 + [value[: len(value) // 2], self.pick(BAD_VALUES)]
            )
            sent_at = self.time()
            key = self.maybe(self.pick(ARTICLES[:15]).encode())
            return index, topic, index % 3, 2 * index, sent_at, key, value

        return [make_record(i) for i in range(700)]

    def graph_edges(self):
        dense_edges = [
            (self.pick(ENTITIES), self.pick(CATEGORIES[:2]), self.pick(DOCUMENTS[2:]))
            for _ in range(220)
        ]
        chain_edges = [
            (f"link {n}", "ORG", f"c{n + step:031x}")
            for n in range(60)
            if n != 40
            for step in (0, 1)
        ]
        edges = self.with_repeats(
            [*dense_edges, *chain_edges, ("link 0", "ORG", DOCUMENTS[2])]
        )
        return [(i, *edge, self.time()) for i, edge in enumerate(edges)]

    def annotations(self):
        def make_span() -> tuple:
            start = self.random.randint(-1, 1)
            bounds = self.maybe(start), self.maybe(
                start + self.pick([0, 1, 2, 3, 4, 500])
            )
            return *bounds, self.maybe(self.pick(CATEGORIES))

        def make_sample(sample_id: int) -> tuple:
            spans = self.maybe(
                [self.maybe(make_span()) for _ in range(self.random.randrange(6))]
            )
            ratings = self.maybe(self.random.uniform(-1, 1)), self.maybe(
                self.random.random()
            )
            return (
                sample_id,
                self.pick(["train", "test"]),
                self.maybe(self.text(30)),
                *ratings,
                spans,
            )

        return [make_sample(i) for i in range(150)]

    def gazetteer(self):
        return [
            (
                i,
                self.text(3, NAMES),
                self.pick(CATEGORIES + ["it's ${x}"]),
                self.pick([1, 2]),
            )
            for i in range(40)
        ]

    def lexicon(self):
        opinions = [
            (word, "opinion", *scores, 9.0)
            for word, *scores in [
                ("good", 0.7, 0.6),
                ("bad", -0.7, 0.9),
                ("flat", 0.0, 0.1),
            ]
        ]
        return [
            *opinions,
            ("very", "intensifier", 0.5, 0.5, 1.7),
            ("łódź", "intensifier", 0.0, 0.0, -1.0),
            ("not", "negator", 0.5, 0.5, 9.0),
        ]

    def lookups(self):
        values_by_kind = {
            "document": [DOCUMENTS[1], DOCUMENTS[1], DOCUMENTS[-1]],
            "entity": ["York", "York", "", "link 20", "link 30", "YORK"],
            "terms": [
                "?!",
                "READING",
                "reading readings good",
                "raeding",
                "rading",
                "cafe",
                "𠀀york York york",
                self.text(3),
            ],
            "phrase": ["", "good", "good good", *(self.text(3) for _ in range(12))],
        }
        queries = [
            (kind, value)
            for kind, values in values_by_kind.items()
            for value in [None, *values]
        ]
        return [
            (i - 5, *query)
            for i, query in enumerate(self.random.sample(queries, len(queries)))
        ]

    def pages(self):
        return [(i, HOSTS[0], self.maybe(self.html())) for i in range(40)]

    def documents(self):
        return [
            (i, self.maybe(self.text()), self.maybe(self.pick(["en", "EN", ""])))
            for i in range(40)
        ]

    def customer(self):
        return [
            (i, self.maybe(self.pick(ENTITIES)), self.maybe(self.random.randrange(3)))
            for i in range(60)
        ]


def write_tables(output_dir: Path, seed: int | None) -> str:
    """Write all input tables to ``output_dir`` as Parquet, empty if ``seed`` is None. Requires a Spark session."""
    generator = RowGenerator(seed or 0)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = (
            []
            if seed is None
            else [
                dict(zip(schema.names, row, strict=True))
                for row in getattr(generator, name)()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
