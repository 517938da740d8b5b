"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc document given member leader fingerprint owner version lines dropped high low size order "
    "range number block slot offset start group part end turn label shard own directory ids a.b"
).split()


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, plus the conflicting columns."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, source string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(c) for c in CONFLICTING_COLUMNS if c not in df.columns),
    )


def generate_prose(seed: int, num_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    syllables = "an ber co dé el fi gu ho in ja ko lu mi no ö pa qui ra su ti".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a"])
        return "".join(rng.sample(syllables, 3))

    word_counts = [
        min(words_per_line, num_words - start)
        for start in range(0, num_words, words_per_line)
    ]
    return "\n".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in word_counts
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and long texts, duplicate rows and ids, and unusual Unicode."""
    shared_text = generate_prose(1, 40)
    return [
        (1, shared_text, "web"),
        (1, shared_text, "web"),
        (2, shared_text.upper(), "web"),
        (3, None, None),
        (4, "", "books"),
        (5, " \t\r\n\x0b\x0c\n", "books"),
        (None, shared_text, "web"),
        (None, generate_prose(2, 30), None),
        (None, None, None),
        (6, "one", "books"),
        (6, "Two words", "web"),
        (7, "ÉTÉ été İı ß 你好，世界 😀 x y\u0085z\x00 é <|endoftext|> it's", "web"),
        (8, generate_prose(3, 30_000), "books"),
        (9, "again " * 20_000, "web"),
        (-(2**63), generate_prose(4, 25) + "\n\n" + shared_text + "\r\n", "web"),
        (2**63 - 2, generate_prose(5, 11), ""),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
