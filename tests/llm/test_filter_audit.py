import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from merchlake.llm.decision_diagram import DecisionDiagram, permutation_swaps
from merchlake.llm.filter_audit import audit_filters
from merchlake.llm.jobs import filter_interactions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    prose,
    table,
    with_conflicting_columns,
)
from tests.results import assert_same_rows, rows

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, documents):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failure_flags = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in documents
        ),
    }
    return {name for name, failed in failure_flags.items() if failed}


def audit_brute_force(documents, labels):
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column_index] == 1} - {None}
        for column_index in (1, 2)
    )
    for partition in {lang or "" for _, _, lang in documents}:
        partition_docs = [
            (doc_id, get_failed_filters(doc_id, text or "", documents))
            for doc_id, text, lang in documents
            if (lang or "") == partition
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = partition_docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if name in failed_filters
                ]
                remaining = [
                    (doc_id, failed_filters)
                    for doc_id, failed_filters in remaining
                    if name not in failed_filters
                ]
                num_redundant = sum(
                    name in failed_filters for _, failed_filters in partition_docs
                ) - len(removed_ids)
                num_unique = sum(
                    failed_filters == {name} for _, failed_filters in partition_docs
                )
                removed_per_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (high_quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        name,
                        (
                            partition,
                            order,
                            step,
                            len(remaining),
                            len(removed_ids),
                            num_redundant,
                            num_unique,
                            *removed_per_label,
                        ),
                    )
                )
                shapley[name] += len(removed_ids)
        yield from ((*row, shapley[name], name) for name, row in steps)


def test_matches_reference_sql(spark, small_lake):
    assert_matches_sql(
        filter_interactions(spark, small_lake), small_lake, "filter_interactions"
    )


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_handles_edge_case_rows_and_threshold_boundaries(request, session):
    words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(150_000, 1),
        "Abcdefghi🙂",
        "Abcdefgh🙂",
        "Ü" * 9,
        "x",
        "X",
        "a  b",
        "a b",
    ]
    texts += map(
        " ".join, (words, words[1:], words[:80] + ["w0"] * 20, words[:79] + ["w0"] * 21)
    )
    texts += ["\x0b".join(words[:79] + ["W0"] * 21), "\xa0".join(words)]
    documents = [(n, text, (None, "", "en")[n % 3]) for n, text in enumerate(texts)]
    documents += [(100, "TWICE #", "de")] * 2 + [
        (None, "x", "de"),
        (None, "no id", "de"),
        (101, "no id", "fr"),
    ]
    documents += [(1000 - n, prose(120, 2), ("en", "de")[n % 2]) for n in range(60)]
    labels = [(n, n % 2, int(n % 3 == 0)) for n in (*range(20), *range(940, 980))]
    labels += [(100, 1, None), (100, 0, 1), (100, 1, 1), (None, 1, 1), (7777, 1, 1)]
    spark = request.getfixturevalue(session)
    tables = {
        "documents": table(spark, documents, DOCUMENTS),
        "labels": table(spark, labels, LABELS),
    }

    result_df = filter_interactions(
        spark, {name: with_conflicting_columns(df) for name, df in tables.items()}
    )

    assert_same_rows(result_df.collect(), audit_brute_force(documents, labels))


def test_audits_arbitrary_boolean_columns(spark):
    flags = [
        (None, True, True),
        (None, True, None),
        (None, False, True),
        (None, None, False),
        (None, True, False),
    ]
    input_df = table(spark, flags, "kept string, short boolean, mask boolean")

    result_df = audit_filters(input_df, ["short", "mask"], "kept", separator=">")

    assert rows(result_df.drop("filter")) == [
        (None, "mask>short", 1, 3, 2, 0, 1, 3),
        (None, "mask>short", 2, 1, 2, 1, 2, 5),
        (None, "short>mask", 1, 2, 3, 0, 2, 5),
        (None, "short>mask", 2, 1, 1, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="different filters"):
        audit_filters(input_df, ["short", "short"], "kept")


def test_handles_empty_input(spark):
    tables = {
        "documents": table(spark, [], DOCUMENTS),
        "labels": table(spark, [], LABELS),
    }
    assert filter_interactions(spark, tables).collect() == []


@pytest.mark.parametrize("filters", range(1, 7))
def test_level_swaps_visit_every_permutation_and_preserve_counts(filters):
    rng = random.Random(filters)
    counts = {
        rng.randrange(1 << filters): (rng.randint(1, 3),) for _ in range(3 * filters)
    }
    diagram = DecisionDiagram(counts, filters)
    seen_orders = {tuple(range(filters))}

    for level in permutation_swaps(filters):
        diagram.swap(level)
        seen_orders.add(tuple(diagram.order))
        for step, ((num_passed,), _) in enumerate(diagram.all_pass_path(), 1):
            applied_mask = sum(1 << variable for variable in diagram.order[:step])
            assert num_passed == sum(
                count for mask, (count,) in counts.items() if not mask & applied_mask
            )
    assert (
        len(seen_orders)
        == len(permutation_swaps(filters)) + 1
        == math.factorial(filters)
    )
