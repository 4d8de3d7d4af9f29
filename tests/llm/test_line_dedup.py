import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from merchlake.llm.columns import sorted_contains
from merchlake.llm.html_extraction import extract_host
from merchlake.llm.jobs import documents_without_boilerplate
from merchlake.llm.line_dedup import (
    find_boilerplate_lines,
    drop_boilerplate_lines,
    find_near_duplicate_lines,
)
from tests.llm.corpora import assert_matches_sql, table, with_conflicting_columns
from tests.results import assert_same_rows, explain_plan, rows

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_corpus_dedup_matches_sql_without_python_udfs(spark, small_lake):
    cleaned_df = documents_without_boilerplate(spark, small_lake)
    assert_matches_sql(cleaned_df, small_lake, "documents_without_boilerplate")
    assert cleaned_df.where("lines_dropped > 0").count() > 100
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hashpartitioning", explain_plan(cleaned_df)
    )


@pytest.mark.parametrize("copies_vote_once", [False, True])
def test_dedup_matches_reference_on_random_sites(scattered, copies_vote_once):
    rng = random.Random(1)
    line_pool = ["Menu", " Menu\r", "menu", "", " ", *(f"line {n}" for n in range(25))]
    pages = [
        (n, rng.choice("aaaaabbc"), "\n".join(rng.choices(line_pool, k=n % 7)))
        for n in range(150)
    ]
    pages += [pages[6]] * 40

    def clean_text(source, text):
        site_pages = [page.split("\n") for _, host, page in pages if host == source]
        page_lines = [
            tuple(dict.fromkeys(filter(None, map(str.strip, lines))))
            for lines in site_pages
        ]
        page_lines = set(page_lines) if copies_vote_once else page_lines
        doc_freq = {
            line: sum(line.strip() in lines for lines in page_lines)
            for line in text.split("\n")
        }
        return "\n".join(
            line
            for line in text.split("\n")
            if doc_freq[line] < 3 or doc_freq[line] / len(page_lines) <= 0.12
        )

    cleaned_df = drop_boilerplate_lines(
        table(scattered, pages, PAGES_SCHEMA),
        "source",
        0.12,
        copies_vote_once=copies_vote_once,
    )

    assert_same_rows(
        cleaned_df.collect(),
        ((n, source, clean_text(source, text)) for n, source, text in pages),
    )


def test_near_duplicate_exemption_matches_reference_without_python_udfs(scattered):
    rng = random.Random(2)
    story = [f"paragraph {n} of a story that is told again and again" for n in range(6)]

    def make_page(body):
        return "\n".join(
            ["Menu " * 200, *body, *["", " Subscribe!"] * (rng.random() < 0.3)]
        )

    pages = [
        (n, "a", make_page([f"a text of its own, number {n}"] * (n % 5)))
        for n in range(60)
    ]
    pages += [
        (60 + n, "a", make_page([*story[: n % 6], f"edit {n}", *story[n % 6 + 1 :]]))
        for n in range(20)
    ]
    pages += [(80, "a", "Subscribe!")] * 50 + [
        (81, "a", None),
        (82, "a", ""),
        (None, None, story[0]),
    ]
    pages += [
        (90 + n, "b", f"{n} " * 90 + f"\n{story[0]}" * (n < 4)) for n in range(10)
    ]

    def find_expected_boilerplate(source):
        site_pages = [
            list(filter(None, map(str.strip, (text or "").split("\n"))))
            for _, host, text in pages
            if host == source
        ]
        distinct_pages = {tuple(dict.fromkeys(lines)) for lines in site_pages}
        doc_freq = Counter(line for lines in distinct_pages for line in lines)
        frequent_lines = {
            line
            for line, count in doc_freq.items()
            if count >= 3 and count / len(distinct_pages) > 0.05
        }
        near_duplicate_margin = Counter()
        for body in {
            tuple(line for line in lines if 2 * doc_freq[line] <= len(distinct_pages))
            for lines in site_pages
        }:
            is_near_duplicate = 2 * sum(
                len(line) for line in body if line in frequent_lines
            ) > sum(map(len, body))
            near_duplicate_margin.update(
                dict.fromkeys(body, 1 if is_near_duplicate else -1)
            )
        return {line for line in frequent_lines if near_duplicate_margin[line] <= 0}

    boilerplate = {
        source: find_expected_boilerplate(source) for source in ("a", "b", None)
    }
    assert boilerplate == {
        "a": {("Menu " * 200).strip(), "Subscribe!"},
        "b": {story[0]},
        None: set(),
    }

    def clean_text(source, text):
        return text and "\n".join(
            line for line in text.split("\n") if line.strip() not in boilerplate[source]
        )

    input_df = with_conflicting_columns(table(scattered, pages, PAGES_SCHEMA))
    cleaned_df = drop_boilerplate_lines(
        input_df, "source", copies_vote_once=True, spare_near_copies=True
    )

    expected = ((n, source, clean_text(source, text)) for n, source, text in pages)
    assert_same_rows(cleaned_df.select("doc_id", "source", "text").collect(), expected)
    exempt_lines_df = find_near_duplicate_lines(
        input_df, "source", find_boilerplate_lines(input_df, "source")
    )
    assert not re.search("Python|Pandas|Arrow", explain_plan(exempt_lines_df))


def test_frequency_threshold_applies_per_site(spark):
    pages = [
        (
            n,
            "https://A.example/p",
            f"own {n}" + "\n Menu\r" * (n < 6) + "\nHalf" * (n < 5),
        )
        for n in range(10)
    ]
    pages += [
        (n, "//b.example:80", f"{n}" + "\nMenu" * (n < 16) + "\nEcho" * 30 * (n == 10))
        for n in range(10, 30)
    ]

    cleaned_df = drop_boilerplate_lines(
        table(spark, pages, PAGES_SCHEMA),
        extract_host("source"),
        max_ratio=0.5,
        count_as="lost",
    )

    texts = dict(rows(cleaned_df, "doc_id", "text"))
    assert texts[0] == "own 0\nHalf"
    assert texts[10] == pages[10][2]
    assert rows(cleaned_df.where("lost > 0"), "doc_id", "lost") == [
        (n, 1) for n in range(6)
    ]


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_handles_edge_case_rows(request, session):
    pages = [
        (1, "a", "Menu"),
        (2, "a", "Menu\n\n \nbody\nMenu\n"),
        (None, "a", "top\nMenu"),
    ]
    pages += [(4, "a", None), (5, "a", "")]
    pages += (
        [(6, None, "Menu")] * 3
        + [(7, "tiny", "twice")] * 2
        + [(8, "hot", "Menu\n")] * 300
    )
    input_df = with_conflicting_columns(
        table(request.getfixturevalue(session), pages, PAGES_SCHEMA)
    )

    cleaned_df = drop_boilerplate_lines(input_df, "source")

    assert cleaned_df.dtypes == input_df.dtypes
    assert rows(cleaned_df, "doc_id", "text") == [
        *[(1, ""), (2, "\n \nbody\n"), (4, None), (5, "")],
        *[(6, "Menu")] * 3 + [(7, "twice")] * 2 + [(8, "")] * 300,
        (None, "top"),
    ]


def test_removes_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(30_000))
    pages_df = table(
        spark, ((n, "a", f"{boilerplate}\nown {n}") for n in range(3)), PAGES_SCHEMA
    )
    assert rows(drop_boilerplate_lines(pages_df, "source"), "text") == [
        ("own 0",),
        ("own 1",),
        ("own 2",),
    ]


def test_handles_empty_input(spark):
    assert (
        drop_boilerplate_lines(table(spark, [], PAGES_SCHEMA), "source").collect() == []
    )


def test_sorted_contains_matches_array_membership(spark):
    evens = F.slice(sequence(lit(0), lit(80), lit(2)), 1, col("id"))
    matches = F.filter(sequence(lit(-1), lit(81)), lambda x: sorted_contains(evens, x))
    assert all(
        row[0] == row[1] for row in spark.range(40).select(matches, evens).collect()
    )
