"""Builders for small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leashline.llm.corpus import SCHEMAS, WORD_PATTERN
from leashline.sources.formats import create_local_table
from tests.compare import assert_scalable_plan, physical_plan

SYLLABLES_BY_LANG = {
    "north": ["sk", "ör", "ven", "ha", "lund", "ik"],
    "south": ["ci", "ón", "la", "que", "mo", "ta"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n\n\n\n",
    "one",
    "12 + 34 = 46 !!",
    "no\u00a0break\u2003wide\x1cseparated \x00nul",
    "İstanbul ΟΔΟΣ Straße e\u0301 日本語 🐕\u200d🦺 <|endoftext|> x<|endoftext|>y",
    "a b\r\na b\r\n\n \n \na b\r",
    "It's  WE'LL   don't 'tis #*$%&|<> ",
    "la " * 50,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def lines(rng: random.Random, count: int, lang: str = "north") -> list[str]:
    return [generate_text(rng, rng.randint(4, 12), lang) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls in every column, unusual and very long texts, and duplicate texts, IDs and rows."""
    rng = random.Random(1)
    regular_docs = [
        make_document(
            100 + i, "\n".join(lines(rng, rng.randint(1, 14), lang)), lang, source
        )
        for i, (lang, source) in enumerate(
            zip(list(SYLLABLES_BY_LANG) * 30, ["web", "Web", "", None, "é"] * 12)
        )
    ]
    return [
        *(make_document(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *regular_docs,
        regular_docs[0],
        make_document(regular_docs[1][0], generate_text(rng, 30)),
        make_document(-5, regular_docs[2][1]),
        make_document(None, regular_docs[4][1]),
        make_document(None, generate_text(rng, 40)),
        make_document(None, None, None, None),
        make_document(2**62, "\n".join(lines(rng, 20_000))),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_table(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with output or likely intermediate column names, plus a non-comparable map column."""
    intermediate_columns = [
        "result",
        "key",
        "found",
        "first",
        "draw",
        "label",
        "row",
        "size",
        "seat",
        "part",
        "count",
        "odd.name",
    ]
    extra_columns = [
        lit("extra").alias(name) for name in (*intermediate_columns, *output_columns)
    ]
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    rows = result.select(
        "result", "key", "found", "first", "draw", "row", "seat", "`odd.name`", "tags"
    ).collect()
    assert rows and all(row == (*["extra"] * 8, {"a": 1}) for row in rows)


def assert_native_plan(result: DataFrame) -> None:
    assert_scalable_plan(result)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(result))


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the given corpus tables to `folder` and return its path. All other tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)
