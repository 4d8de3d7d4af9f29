"""Five lightweight filters for low-quality and duplicate text, using only built-in Spark functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    unhex,
)

from merchlake.llm.frames import join_lookup
from merchlake.sources.scratch import materialize

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "#$%&*|"

TEXT_FILTERS = {
    "A": f"has fewer than {MIN_WORDS} words",
    "B": f"has fewer than {MIN_DISTINCT_PERCENT} distinct words in a hundred",
    "C": f"has more than {MAX_CAPITALS_PERCENT} of the letters A to Z in a hundred code points",
    "D": f"holds one of {SYMBOLS}",
    "E": "is identical to the text of a smaller doc_id",
}


def evaluate_text_filters(
    documents: DataFrame, passthrough: Mapping[str, Column], scratch: str | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``passthrough`` columns and a failure flag for each of the `TEXT_FILTERS`.

    The full text is evaluated regardless of length, and null is treated as empty. Words are split on ASCII whitespace
    and are case-sensitive. Each filter is applied to all documents independently. Rows that share an id are not
    duplicates of each other, and rows with a null id are excluded from duplicate detection. The ``origin`` column holds
    the input partition id, which a downstream join can use to salt otherwise identical rows.

    The text is scanned once and never shuffled: the flags and a SHA-256 digest of each text are materialized in
    ``scratch``.
    """
    text = col("text")
    word_count = size("words").cast("long")
    char_count = length(text).cast("long")
    uppercase_count = regexp_count(text, lit("[A-Z]")).cast("long")
    metadata = struct(
        *(column.alias(name) for name, column in passthrough.items()),
        spark_partition_id().alias("origin"),
    )
    filter_results = materialize(
        documents.select(
            "doc_id", coalesce("text", lit("")).alias("text"), metadata.alias("carried")
        )
        .withColumn("words", array_remove(split(text, r"[\x20\x09-\x0D]+"), ""))
        .select(
            "doc_id",
            "carried",
            (word_count < MIN_WORDS).alias("A"),
            (
                100 * size(array_distinct("words")).cast("long")
                < MIN_DISTINCT_PERCENT * word_count
            ).alias("B"),
            (100 * uppercase_count > MAX_CAPITALS_PERCENT * char_count).alias("C"),
            text.rlike(f"[{SYMBOLS}]").alias("D"),
            unhex(sha2(text, 256)).alias("digest"),
        ),
        scratch,
    )
    id_ranges = filter_results.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = materialize(
        id_ranges.filter("first_id < last_id").drop("last_id"), scratch
    )
    is_duplicate = (col("first_id") < col("doc_id")).eqNullSafe(True)
    flagged = join_lookup(
        filter_results, duplicates, "digest", ["doc_id", "carried.origin"]
    ).withColumn("E", is_duplicate)
    return flagged.select("doc_id", "carried.*", *TEXT_FILTERS)
