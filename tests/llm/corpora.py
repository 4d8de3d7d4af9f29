"""Helpers for building small test corpora, and a reference implementation for tokenizing them."""

import random
from collections.abc import Iterable
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from merchlake.llm.jobs import TOKEN_VOCABULARY
from merchlake.llm.tokenizer import get_vocabulary_path
from merchlake.specs import build_spec_sql
from tests.results import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  two  words  ",
    "Tabs\tand\r\nline\x0bfeeds\x0c, it's 3.14 o'clock\n\nagain \n",
    "no break   wide　space   thin\x1f\x85end",
    "Größe, déjà vu, é, İstanbul, Ελλάδα, Россия, 日本語のテキスト, 한국어 🙂👩‍👩‍👧",
    "<|endoftext|> <s> </s> <0x41> nul\x00byte",
    "a" * 700 + " " * 70 + "ab" * 300,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "node least key row origin host line page salt kept content digest head end site form parsed tokens start length "
    "score found positive language copies usable _salt _bucket a.b part mask piece pool block offset rank words"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def prose(num_words: int, seed: int) -> str:
    """Generate text made of random words, 12 per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(1, 8)))
        for _ in range(num_words)
    )
    return "".join(
        word + (" " if (index + 1) % 12 else ".\n") for index, word in enumerate(words)
    )


def read_rows(lake: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{lake}/{table_name}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, lake: str, spec_name: str) -> None:
    with duckdb.connect() as connection:
        for source in ("documents", "embeddings", "labels"):
            connection.sql(f"CREATE VIEW {source} AS FROM '{lake}/{source}.parquet'")
        expected = connection.sql(build_spec_sql(spec_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def encode_reference(text: str | None, vocabulary: str = TOKEN_VOCABULARY) -> list[int]:
    return [
        *_load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        0,
    ]


def unpack_token_ids(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


def find_connected_components(
    ids: list[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component, given a symmetric adjacency matrix."""
    components = np.arange(len(ids))
    while (
        (
            neighbor_min := np.where(adjacency, components, components[:, None]).min(
                axis=1, initial=len(ids)
            )
        )
        < components
    ).any():
        components = np.minimum(components, neighbor_min)
    non_null_members = [
        (component, node_id)
        for component, node_id in zip(components, ids)
        if node_id is not None
    ]
    min_id_by_component = dict(sorted(non_null_members, reverse=True))
    return [min_id_by_component.get(component) for component in components]


@cache
def _load_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(vocabulary))
