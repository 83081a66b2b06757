"""Small test corpora. All texts here, including the deliberately garbled ones, are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvara.llm.corpus import DOCUMENTS_SCHEMA
from solvara.sources.tables import create_small_dataframe

SYLLABLES = {
    "en": ["the", "ing", "er", "an", "wh", "ly", "ou", "st", "ed", "sh"],
    "de": ["sch", "ung", "ein", "keit", "ü", "ß", "ge", "pf", "lich", "zu"],
    "ru": ["ст", "но", "ть", "ого", "ий", "при", "же", "ко", "ва", "ль"],
}

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    " two\twords\n",
    "12345 678",
    "Ünï Çödé İstanbul ǅ ΣΑΣ 😀 漢字。",
    "no\xa0break space\x85next\x1cfile nul\x00byte",
    "line\r\nline\r\n\n\nline\r\nline",
    "it's we'll  I'M   a\n\n b　 c \xa0d <|endoftext|> x.\n\nY",
    "a b c d e f g h " * 3,
    "x" * 20_000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "content lead place kept range_no group_size fingerprint component line tokens leaf text_hash lines words "
    "held_out block perplexity domain rate predicted prediction score ids length offset _salt count "
    "row load is_content"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with up to three sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_rows() -> list[dict]:
    """Build rows of prose with duplicates, edge-case texts, one very long text, nulls, and min and max int64 ids."""
    rng = random.Random(0)
    langs = rng.choices(list(SYLLABLES), k=90)
    texts = [
        (generate_prose(rng, rng.randrange(30, 300), lang), lang) for lang in langs
    ]
    texts += [texts[0]] * 40 + [
        (texts[1][0] + " more", None),
        (generate_prose(rng, 40_000), "en"),
    ]
    texts += [(text, rng.choice(["en", None])) for text in EDGE_CASE_TEXTS]
    ids = rng.sample([*range(len(texts) - 2), -(2**63), 2**63 - 1], len(texts))
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": rng.choice(["web", None]),
            "n_chars": None,
        }
        for doc_id, (text, lang) in zip(ids, texts, strict=True)
    ]


def documents(spark: SparkSession, rows: list[dict | str | None]) -> DataFrame:
    """Build a multi-partition DataFrame from rows or texts (ids from 0), with extra columns to test name collisions."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": doc_id, "text": row}
        for doc_id, row in enumerate(rows)
    ]
    extra_columns = {name: F.lit("extra") for name in CLASHING_NAMES}
    return (
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns(extra_columns)
    )


def write_corpus(output_dir: Path, rows: list[dict], labels: list[dict]) -> str:
    """Write the ``documents`` and ``labels`` tables to ``output_dir`` as Parquet."""
    string, int64 = pa.string(), pa.int64()
    schemas = {
        "documents": pa.schema(
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            }
        ),
        "labels": pa.schema(
            {"doc_id": int64, "quality": pa.int32(), "toxic": pa.int32()}
        ),
    }
    for (name, schema), records in zip(schemas.items(), (rows, labels), strict=True):
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def fetch_sorted_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return sorted(connection.execute(sql).fetchall())
