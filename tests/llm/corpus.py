"""Small test corpora and helpers. All texts in this module are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.support import sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Two  Words",
    "a b c\u0085 d 　 e  \nf",
    "É é İ ß ΟΔΟΣ 🏁 é ́x 漢字, かな.",
    "nul\0byte and\x1fseparators\x7f here",
    "it's we'll 'tis '' 3.14, U.S.A... <|endoftext|> a<|endoftext|>.",
    "line\r\nline\r\n\n\nline\n line\n",
    "x" * 3000,
    "again " * 700,
]


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def random_text(seed: int, length: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def lower_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(word_pattern, (text or "").encode().lower().decode())


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def sample_rows(name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet").to_pylist()


def sample_texts() -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_rows("documents")}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
