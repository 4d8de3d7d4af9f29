import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from merchlake.llm.exact_dedup import find_exact_duplicates, sort_by_content
from merchlake.llm.jobs import exact_copies
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    prose,
    table,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, rows


def deduplicate_brute_force(documents):
    ids_by_text = defaultdict(list)
    for doc_id, text in documents:
        ids_by_text[re.sub(r"[ \x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda x: (x is None, x))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def test_matches_reference_sql(spark, small_lake):
    assert_matches_sql(exact_copies(spark, small_lake), small_lake, "exact_copies")


def test_matching_is_case_sensitive_and_collapses_whitespace_without_trimming(spark):
    texts = ["a b", "a \t\r\n b", " a b", "A b", "a b", None, ""]
    result_df = find_exact_duplicates(table(spark, enumerate(texts)))
    assert rows(result_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
    ]


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_handles_edge_case_rows_and_groups_spanning_range_partitions(request, session):
    long_text = prose(300_000, 1)
    documents = [
        *enumerate(EDGE_CASE_TEXTS * 3),
        (None, "x"),
        (None, "no id"),
        (None, "no id"),
    ]
    documents += [
        (70, long_text + "a"),
        (71, long_text + "b"),
        (72, long_text + "a"),
        (72, "same id, other text"),
    ]
    documents += [(n, "hot  copy") for n in range(100, 500)] + [
        (-1, "repeated row")
    ] * 300
    documents += [
        (n, "one long shared beginning " * 5 + str(n % 70)) for n in range(500, 800)
    ]
    random.Random(0).shuffle(documents)
    result_df = find_exact_duplicates(
        with_conflicting_columns(table(request.getfixturevalue(session), documents))
    )
    assert_same_rows(result_df.collect(), deduplicate_brute_force(documents))


def test_hot_key_is_spread_across_range_partitions(scattered):
    sorted_df = sort_by_content(
        table(scattered, ((n, "hot" if n % 2 else str(n)) for n in range(2000)))
    )
    assert (
        sorted_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
