"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Three synthetic languages, one of them in Cyrillic script.
SYLLABLES = {
    "xa": "ka mo ri tu ne sha lo vi pa ze".split(),
    "xb": "sch ün bra eck tz orf gel ät wun dri".split(),
    "xc": "ко ми ра ту не ща ло ви па зе".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "12 34 !!",
    "a",
    "\x00",
    "🌰 🌰",
    "İ ǅ ß ΟΔΟΣ",
    "x" * 70_000,
]


def prose(rng: random.Random, num_words: int, lang: str = "xa") -> str:
    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    suffixes = rng.choices(["", ",", ".", ".\n"], [20, 1, 2, 1], k=num_words)
    return (
        " ".join(make_word() + suffix for suffix in suffixes)
        .replace("\n ", "\n")
        .strip()
        + "."
    )


def random_han_text(rng: random.Random, num_chars: int) -> str:
    """Generate random Han characters with no spaces between them."""
    return "".join(chr(0x4E00 + rng.randrange(400)) for _ in range(num_chars))


def make_multilingual_docs(num_languages: int, docs_per_language: int) -> list[tuple]:
    """Generate documents in synthetic languages, each with its own eight-word vocabulary."""
    rng, rows = random.Random(1), []
    for lang_index in range(num_languages):
        vocabulary = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(8)
        ]
        texts = (
            " ".join(rng.choices(vocabulary, k=40)) for _ in range(docs_per_language)
        )
        rows += [(text, f"l{lang_index:03d}", "web") for text in texts]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def _make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=False)) for r in rows], schema
    )


def make_df(spark, rows: list[tuple], table: str = "documents"):
    """Create a DataFrame from tuples in schema order; omitted trailing columns are null."""
    return spark.createDataFrame(_make_arrow_table(table, rows)).coalesce(3)


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(_make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def with_clashing_columns(docs, *names: str):
    """Add string columns whose names collide with output or intermediate columns."""
    names = dict.fromkeys(
        [*names, "row", "label", "count", "node", "_salt", "odd.name"]
    )
    return docs.selectExpr("*", *(f"'own {name}' AS `{name}`" for name in names))
