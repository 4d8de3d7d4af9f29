"""Boilerplate line removal based on per-host line frequency, using only built-in Spark functions.

A line is boilerplate for a host if it appears on too large a fraction of that host's pages. The same line may be
valid content on another host. Only line hashes are shuffled for counting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from merchlake.llm.columns import sorted_contains
from merchlake.llm.frames import join_lookup
from merchlake.sources.scratch import materialize, working_folder

MAX_RATIO = 0.05
MIN_PAGES = 3

# A line on more than this fraction of a host's pages is part of the site template, however much of each page it fills.
TEMPLATE_RATIO = 0.5

ASCII_SPACE = " \t\n\x0b\x0c\r"


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    scratch: str | None = None,
    copies_vote_once: bool = False,
) -> DataFrame:
    """Return, per ``host``, the ``line`` hashes found on more than ``max_ratio`` of its pages, with their ``ratio``.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their content. Each
    line is counted once per page. Pages with null or empty text count towards the host's total. With
    ``copies_vote_once``, a host's pages with identical lines are deduplicated first, so that frequently duplicated
    text is not mistaken for boilerplate. The counts are materialized in ``scratch``.
    """
    if not 0 < max_ratio < 1:
        raise ValueError(
            f"the boilerplate ratio must lie between 0 and 1, not {max_ratio}"
        )
    # Add a null sentinel line to every page so that the same aggregation also yields the page totals.
    hashes = array_union(
        array(lit(None)), transform(_split_lines(coalesce("text", lit(""))), _line_hash)
    )
    page_lines = pages.select(_host_column(host), hashes.alias("votes")).filter(
        col("host").isNotNull()
    )
    if copies_vote_once:
        page_lines = page_lines.distinct()
    line_counts = materialize(
        page_lines.select("host", explode_outer("votes").alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages),
        scratch,
    )
    host_totals = line_counts.filter(col("line").isNull()).select(
        "host", col("pages").alias("host_pages")
    )
    return (
        join_lookup(
            line_counts.filter(col("line").isNotNull()), host_totals, "host", ["line"]
        )
        .withColumn("ratio", col("pages") / col("host_pages"))
        .filter(col("ratio") > max_ratio)
    )


def find_near_duplicate_lines(
    pages: DataFrame,
    host: Column | str,
    frequent_lines: DataFrame,
    scratch: str | None = None,
) -> DataFrame:
    """Return the ``host`` and ``line`` of frequent lines that form the body of near-duplicate pages.

    ``frequent_lines`` is the output of `find_boilerplate_lines`. True boilerplate surrounds content that varies, so a
    page is treated as a near duplicate if most of its bytes, excluding the site template, are in frequent lines. A
    line is returned if most pages containing it are near duplicates. Pages with identical lines are counted once.
    Near duplicates that make up more than `TEMPLATE_RATIO` of a host's pages are mistaken for its template.
    """
    line = col("line")
    is_template = col("ratio") > TEMPLATE_RATIO
    categories = {
        "template": when(is_template, line),
        "frequent": when(~is_template, line),
    }
    by_host = frequent_lines.groupBy("host").agg(
        *(_collect_sorted(expr).alias(name) for name, expr in categories.items())
    )
    host_lookup = materialize(by_host.filter(size("frequent") > 0), scratch)

    def to_line_struct(text: Column) -> Column:
        return struct(
            _line_hash(text).alias("line"), octet_length(_trim_line(text)).alias("size")
        )

    def sum_bytes(column_name: str) -> Column:
        return aggregate(
            column_name, lit(0).cast("long"), lambda acc, x: acc + x["size"]
        )

    lines = transform(_split_lines(col("text")), to_line_struct)
    body_lines = F.filter(
        lines,
        lambda x: x["line"].isNotNull() & ~sorted_contains(col("template"), x["line"]),
    )
    shared_lines = F.filter(
        "body", lambda x: sorted_contains(col("frequent"), x["line"])
    )
    classified_pages = (
        join_lookup(
            pages.select(_host_column(host), xxhash64("text").alias("salt"), "text"),
            host_lookup,
            "host",
            ["salt"],
        )
        .filter(col("frequent").isNotNull())
        .withColumn("body", body_lines)
        .withColumn("shared", shared_lines)
        .select(
            "host",
            xxhash64("body.line").alias("page"),
            array_distinct("shared.line").alias("lines"),
            (2 * sum_bytes("shared") > sum_bytes("body")).alias("is_version"),
        )
        .distinct()
    )
    return (
        classified_pages.select(
            "host", explode_outer("lines").alias("line"), "is_version"
        )
        .groupBy("host", "line")
        .agg((2 * count_if("is_version") > count("*")).alias("is_body"))
        .filter("is_body")
        .drop("is_body")
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
    scratch: str | None = None,
    copies_vote_once: bool = False,
    spare_near_copies: bool = False,
) -> DataFrame:
    """Remove each host's boilerplate (see `find_boilerplate_lines`) from ``text``, keeping all rows and columns.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines are kept, and the
    remaining lines keep their order and exact bytes. Null text stays null, and text that is entirely boilerplate
    becomes empty. Pages with a null host are unchanged. Duplicate rows are all returned, and count as separate pages
    unless ``copies_vote_once`` is set. Every line is checked regardless of text length, and empty input gives empty
    output. ``count_as`` names an output column for the number of lines removed; it is the only added column that can
    overwrite an existing one. The result is backed by a table in ``scratch``.

    With ``spare_near_copies``, lines that are frequent only because of near-duplicate pages are kept, at the cost
    of one extra scan; see `find_near_duplicate_lines`.
    """
    with working_folder(pages.sparkSession) as work_dir:
        boilerplate = find_boilerplate_lines(
            pages, host, max_ratio, min_pages, work_dir, copies_vote_once
        )
        if spare_near_copies:
            boilerplate = boilerplate.join(
                find_near_duplicate_lines(pages, host, boilerplate, work_dir),
                ["host", "line"],
                "anti",
            )
        host_lookup = materialize(
            boilerplate.groupBy("host").agg(
                _collect_sorted(col("line")).alias("boilerplate")
            ),
            scratch,
        )
    salted_pages = pages.select(
        _host_column(host), xxhash64("text").alias("salt"), struct("*").alias("page")
    )
    lines = _split_lines(col("page.text"))
    content_lines = F.filter(
        lines, lambda line: ~sorted_contains(col("boilerplate"), _line_hash(line))
    )
    page = col("page").withField("text", array_join("kept", "\n"))
    if count_as:
        page = page.withField(
            count_as,
            coalesce(array_size(lines) - array_size("kept"), lit(0)).cast("long"),
        )
    cleaned = join_lookup(salted_pages, host_lookup, "host", ["salt"]).withColumn(
        "kept", content_lines
    )
    return cleaned.select(page.alias("page")).select("page.*")


def _host_column(host: Column | str) -> Column:
    return (col(host) if isinstance(host, str) else host).alias("host")


def _collect_sorted(line: Column) -> Column:
    """Collect line hashes into a sorted array.

    The array is bounded: a host has fewer than (mean lines per page) / max_ratio frequent lines, regardless of its
    page count.
    """
    return sort_array(collect_list(line))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(ASCII_SPACE))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = _trim_line(line)
    return when(trimmed != "", xxhash64(trimmed))
