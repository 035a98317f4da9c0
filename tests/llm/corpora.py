"""Small test corpora. All texts, languages, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from functools import cache
from itertools import accumulate
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sobremesa.sources.schemas import create_small_dataframe

SYLLABLES = {
    "en": "th ing er an wh ou ly sh ea ed ight ow".split(),
    "de": "sch ung ein ver keit ü pf tz ach ö ge lich".split(),
    "es": "ción ñ os ll rr ado ez í ue ja ar mente".split(),
}
# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = """
    a.b block content count hash host ids key kept language leader length local offset rank row salt score size
    start step uses votes weight
    """.split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def _build_vocabulary(lang: str) -> tuple[list[str], list[float]]:
    random = Random(lang)
    words = [
        "".join(random.choices(SYLLABLES[lang], k=min(4, 1 + rank.bit_length() // 3)))
        for rank in range(4000)
    ]
    return words, list(accumulate(1 / rank for rank in range(2, 4002)))


def generate_text(random: Random, num_words: int, lang: str = "en") -> str:
    """Generate text in a synthetic language with Zipf-like word frequencies."""
    vocabulary, cum_weights = _build_vocabulary(lang)
    return " ".join(random.choices(vocabulary, cum_weights=cum_weights, k=num_words))


def replace_random_words(random: Random, text: str, fraction: float) -> str:
    """Replace approximately the given fraction of words with random ones."""
    return " ".join(
        generate_text(random, 1) if random.random() < fraction else word
        for word in text.split()
    )


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


@cache
def odd_tables() -> dict[str, list[tuple]]:
    random = Random(1)
    items = [generate_text(random, num_words) for num_words in (15, 30, 150)]
    regular_texts = [
        (generate_text(random, random.randint(40, 200), lang), lang)
        for lang in [*SYLLABLES] * 12
    ]
    first = regular_texts[0][0]
    second = regular_texts[3][0]
    edge_cases = [
        *(
            None,
            None,
            "",
            " \t\n\x0b\x0c\r",
            "12 345 ?!",
            "one",
            "ONE",
            "one two",
            "a\x00b a\x00 a",
            "É é é 😀",
        ),
        *(
            first,
            first,
            first.replace(" ", " \n"),
            first.upper(),
            second + " extra",
            replace_random_words(random, second, 0.01),
        ),
        *(
            generate_text(random, 30_000) + f" {items[0]}",
            "x" * 40_000,
            "again " * 3000,
            "<|endoftext|> it's ΣΑΣ é",
        ),
        f"{generate_text(random, 50)} {items[1].title()}, {generate_text(random, 50)}.\nReleased under the MIT License.",
        f'😀 {generate_text(random, 60)} Token = "{"0123456789abcdef" * 2}" AKIA{"EXAMPLE0" * 2} pwd: x9!Kq2#vLp7z',
    ]
    texts = [
        *regular_texts,
        *((text, "en") for text in edge_cases),
        (generate_text(random, 80), None),
    ]
    docs = [
        (n, text, lang, None if n % 9 == 0 else f"src{n % 2}")
        for n, (text, lang) in enumerate(texts, start=-3)
    ]
    docs += [
        docs[7],
        docs[7],
        (docs[8][0], "", None, None),
        (None, first, "en", "src0"),
        (2**63 - 1, "last", "en", ""),
    ]
    page = (
        1,
        "https://a.example.de/",
        f'<html lang="de"><body>{generate_text(random, 40, "de")}</body></html>',
    )
    return {
        "documents": docs,
        "benchmark": [
            *enumerate(items),
            (0, items[0]),
            (7, None),
            (8, ""),
            (9, "?!"),
            (None, generate_text(random, 20)),
        ],
        "labels": [
            *((n, 1) for n in range(-3, 20)),
            (5, 1),
            (21, 0),
            (22, None),
            (None, 1),
            (999, 1),
        ],
        "pages": [page, page, (2, None, None), (3, "not a url", "<p>"), (None, "", "")],
    }


def get_edge_case_texts() -> dict[int, str]:
    """Return the expected text for each non-null document ID after deduplicating the edge-case rows."""
    rows = sorted(
        (doc_id, text or "")
        for doc_id, text, *_ in odd_tables()["documents"]
        if doc_id is not None
    )
    return dict(rows)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the four corpus tables as Parquet, adding ``CONFLICTING_COLUMNS`` to each."""
    long_type, string_type = pa.int64(), pa.string()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
        },
        "benchmark": {"item_id": long_type, "text": string_type},
        "labels": {"doc_id": long_type, "quality": pa.int32()},
        "pages": {"page_id": long_type, "url": string_type, "html": string_type},
    }
    for name, schema in schemas.items():
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "extra")
            | dict(zip(schema, row, strict=True))
            for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(CONFLICTING_COLUMNS, string_type) | schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_query(folder: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
