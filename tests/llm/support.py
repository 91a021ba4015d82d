"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import to_arrow_table

DOCS_SCHEMA = "doc_id long, text string"
TABLE_SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "word",
    "  padded \n\n text  ",
    "it's I'LL 'tis we've  'd",
    "no\xa0break \u3000 spaces\x85\xa0  x \x1c\x1f y",
    "café \u0301alone ΟΔΟΣ İstanbul ǅ ﬁ \u0558\u088f",
    "数字 ١٢٣ ½ 12345678901234567890 🎬👩\u200d👩\u200d👧",
    "a<|endoftext|>b <|endoftext|><|startoftext|> <|ENDOFTEXT|> <s> </s> <|endoftext",
    "nul\x00byte ▁ mark▁ ▁x \ufeff",
    "a" * 1001,
    "=" * 333 + " " * 77 + "\n" * 9 + "ab" * 200,
)

# Column names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "_found __found _words _windows _lines _range _fields _ids key size path tokens rank draw "
    "_group _salt digest block node spans host wrapper count position a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_unique_text(n_words: int, seed: object) -> str:
    """Generate a deterministic pseudo-random word sequence that is distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(n_words))


def generate_synthetic_language_text(syllables: str, n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def write_corpus(data_dir: Path, **tables: list) -> str:
    """Write the given tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return conn.sql(sql).to_arrow_table()
