"""Extract the main text of web pages using wrapper induction.

1. Parse each page once into a layout and its text blocks.
2. Use each site's most common layout as its pattern, and align the site's layouts to it with simple tree matching.
   This assigns every block a slot id that is consistent across the site's pages.
3. Count the texts in each slot. Text that appears in the same slot on most pages is constant, i.e. template text.
4. Treat varying slots as content, and induce a wrapper per layout from the slot stats (see `merchlake.llm.wrappers`).

Raw HTML is never shuffled, and counts are partially aggregated in each task, so a very large site is not a bottleneck.
"""

import json
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    get,
    inline,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from merchlake.functions.numbers import or_zero, total
from merchlake.llm.columns import apply_in_chunks, sorted_contains, text_or_empty
from merchlake.llm.dom import HEADING_TAGS, parse_page
from merchlake.llm.frames import join_lookup
from merchlake.llm.layouts import Layout, Node, align_layout, build_layout
from merchlake.llm.wrappers import (
    MIN_PROSE_CHARS,
    VERSION_SHARE,
    SlotStats,
    find_content_nodes,
)
from merchlake.sources.scratch import materialize, working_folder

# Text is constant if it appears in the same slot on at least this share of a site's distinct pages, and on more than
# one. Dropping it from the article region requires more pages, since two pages may be versions of the same article.
TEMPLATE_SHARE = 0.75
MIN_TEMPLATE_PAGES = 3

# Node classes assigned by a wrapper. A subheading is kept with the text below it, even if it appears in every article.
LEFT_OUT, CONTENT, SUBHEADING = range(3)

# Within a page, ``votes`` marks the first occurrence of a text in a node, and ``opens`` marks the node's first block.
BLOCK_TYPE = pa.struct(
    dict(
        node=pa.int32(),
        text=pa.string(),
        prose=pa.int32(),
        votes=pa.bool_(),
        opens=pa.bool_(),
    )
)
PARSED_PAGE_TYPE = pa.struct({"layout": pa.string(), "blocks": pa.list_(BLOCK_TYPE)})


def extract_host(url: Column | str) -> Column:
    """Return the lower-cased host of a URL without user info or port, or null if it has no host."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def extract_main_text(pages: DataFrame, scratch: str | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each input row, joining the article's blocks with blank lines.

    Pages are parsed in full regardless of length or depth. Null, empty or malformed ``html`` yields whatever text can
    be recovered, possibly none. A page without a host is treated as its own site, so it has no template text. Duplicate
    rows and pages are counted once, and all versions of an article retain its text, however many there are. Other
    columns are ignored, and empty input gives empty output. The result is backed by tables in ``scratch``.
    """
    pages = parse_pages(pages, scratch)
    with working_folder(pages.sparkSession) as work_dir:
        forms = align_site_layouts(pages, work_dir)
        wrappers = materialize(
            _induce_wrappers(forms, *compute_slot_stats(pages, forms, work_dir)),
            scratch,
        )

    def get_node_class(block: Column) -> Column:
        return col("parts")[block["node"]]

    def flag_varying(block: Column) -> Column:
        slot_text_hash = xxhash64(col("slots")[block["node"]], xxhash64(block["text"]))
        return block.withField(
            "varies", ~sorted_contains(col("template"), slot_text_hash)
        )

    def should_keep(block: Column, index: Column) -> Column:
        return (
            block["varies"]
            | (get_node_class(block) == SUBHEADING)
            & get("content", index + 1)["varies"]
        )

    retained_chars = _count_prose_chars("own")
    total_chars = _count_prose_chars("content")
    is_article_version = (
        (retained_chars < MIN_PROSE_CHARS)
        & (total_chars >= MIN_PROSE_CHARS)
        & (retained_chars < VERSION_SHARE * total_chars)
    )
    texts = when(is_article_version, col("content.text")).otherwise(col("own.text"))
    return (
        join_lookup(
            pages.select("page_id", "url", "form", "blocks"),
            wrappers,
            "form",
            ["page_id", "url"],
        )
        .withColumn(
            "content",
            transform(
                F.filter("blocks", lambda block: get_node_class(block) != LEFT_OUT),
                flag_varying,
            ),
        )
        .withColumn("own", F.filter("content", should_keep))
        .select("page_id", "url", array_join(texts, "\n\n").alias("text"))
    )


def parse_pages(pages: DataFrame, scratch: str | None) -> DataFrame:
    """Parse and materialize each page's ``layout`` and ``blocks``. ``form`` is the hash of ``site`` and ``layout``."""
    parsed = apply_in_chunks(
        text_or_empty("html"),
        lambda: _parse_page_batch,
        from_arrow_type(PARSED_PAGE_TYPE),
    )
    site = xxhash64(coalesce(extract_host("url"), concat(lit("/"), "html")))
    return materialize(
        pages.select(
            "page_id", "url", site.alias("site"), parsed.alias("parsed")
        ).select(
            "page_id",
            "url",
            "site",
            xxhash64("site", "parsed.layout").alias("form"),
            "parsed.*",
        ),
        scratch,
    )


def align_site_layouts(pages: DataFrame, scratch: str | None) -> DataFrame:
    """Map the nodes of each ``form`` to ``slots`` in its site's pattern. Slot ids are unique across sites."""
    non_empty_count = count_if(size("blocks.node") > 0).alias("pages")
    forms = materialize(
        pages.groupBy("site", "form", "layout").agg(non_empty_count), scratch
    )
    patterns = forms.groupBy("site").agg(
        max_by("layout", struct("pages", "form")).alias("pattern")
    )
    pair_json = concat(lit("["), "layout", lit(","), "pattern", lit("]"))
    return materialize(
        join_lookup(forms, materialize(patterns, scratch), "site", ["form"])
        .select(
            "site",
            "form",
            "layout",
            apply_in_chunks(pair_json, lambda: _align_layouts, "array<long>").alias(
                "slots"
            ),
        )
        .withColumn("slots", transform("slots", lambda slot: xxhash64("site", slot))),
        scratch,
    )


def compute_slot_stats(
    pages: DataFrame, forms: DataFrame, scratch: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return per-slot and per-site statistics, computed over each site's distinct pages.

    Per ``slot``, ``pages`` counts the pages with text in it, ``prose`` counts its non-link characters, and ``varying``
    counts those of its distinct non-constant texts. Per ``site``, ``lead`` is the slot with the highest ``varying``,
    and ``template`` is a sorted array of the (slot, text) hashes of its template text.
    """
    hashed_blocks = transform(
        "blocks", lambda block: block.withField("text", xxhash64(block["text"]))
    )
    distinct_pages = materialize(
        pages.where(size("blocks") > 0)
        .select("site", "form", hashed_blocks.alias("blocks"))
        .groupBy("site", xxhash64("blocks.text").alias("content"))
        .agg(F.min(struct("form", "blocks")).alias("page"))
        .select("site", "content", "page.*"),
        scratch,
    )
    page_counts = materialize(
        distinct_pages.groupBy("site").agg(count("*").alias("site_pages")), scratch
    )
    forms_with_counts = materialize(
        join_lookup(forms, page_counts, "site", ["form"]).select(
            "form", "slots", "site_pages"
        ),
        scratch,
    )
    is_constant = (col("seen") > 1) & (
        col("seen") >= TEMPLATE_SHARE * col("site_pages")
    )
    template_hash = when(
        is_constant & (col("seen") >= MIN_TEMPLATE_PAGES), xxhash64("slot", "text")
    )
    slot_stats = materialize(
        join_lookup(distinct_pages, forms_with_counts, "form", ["content"])
        .select("site", "site_pages", inline(transform("blocks", _with_slot)))
        .where("votes")
        .groupBy("site", "site_pages", "slot", "text")
        .agg(
            count("*").alias("seen"),
            count_if("opens").alias("opens"),
            F.max("prose").alias("prose"),
        )
        .groupBy("site", "slot")
        .agg(
            F.sum("opens").alias("pages"),
            F.sum(col("seen") * col("prose")).alias("prose"),
            total("prose", ~is_constant).alias("varying"),
            # Bounded: a site has fewer constant (slot, text) pairs than (its mean blocks per page) / TEMPLATE_SHARE.
            collect_list(template_hash).alias("template"),
        ),
        scratch,
    )
    template = sort_array(
        flatten(collect_list(when(size("template") > 0, col("template"))))
    )
    lead_slot = max_by("slot", struct("varying", "slot"))
    return slot_stats, materialize(
        slot_stats.groupBy("site").agg(
            lead_slot.alias("lead"), template.alias("template")
        ),
        scratch,
    )


def _with_slot(block: Column) -> Column:
    return block.withField("slot", col("slots")[block["node"]])


def _induce_wrappers(
    forms: DataFrame, slot_stats: DataFrame, site_stats: DataFrame
) -> DataFrame:
    """Build a wrapper per ``form``: its node classes (``parts``), its ``slots`` and its site's ``template``."""
    nodes = forms.select("form", posexplode("slots").alias("node", "slot"))
    node_stats = struct(
        "node",
        array("slot", *map(or_zero, ("pages", "prose", "varying"))).alias("figures"),
    )
    form_stats = (
        join_lookup(nodes, slot_stats.drop("site", "template"), "slot", ["form"])
        .groupBy("form")
        .agg(sort_array(collect_list(node_stats))["figures"].alias("votes"))
    )
    node_classes = apply_in_chunks(
        to_json(struct("layout", "votes", "lead")),
        lambda: _classify_nodes,
        "array<byte>",
    )
    forms_with_stats = join_lookup(forms, site_stats, "site", ["form"]).join(
        form_stats, "form"
    )
    return forms_with_stats.select(
        "form", "slots", "template", node_classes.alias("parts")
    )


def _count_prose_chars(blocks_col: str) -> Column:
    return aggregate(
        blocks_col, lit(0).cast("long"), lambda acc, block: acc + block["prose"]
    )


def _parse_page_batch(pages: pa.Array) -> pa.Array:
    def parse(html: str) -> dict:
        body, blocks = parse_page(html)
        layout, node_indices = build_layout(body)
        block_records = []
        texts_by_node = defaultdict(set)
        for element, text, prose_chars in blocks:
            seen_texts = texts_by_node[node_indices[element]]
            block_records.append(
                (
                    node_indices[element],
                    text,
                    prose_chars,
                    text not in seen_texts,
                    not seen_texts,
                )
            )
            seen_texts.add(text)
        return {"layout": json.dumps(layout), "blocks": block_records}

    return pa.array(list(map(parse, pages.to_pylist())), PARSED_PAGE_TYPE)


def _layout(nodes: list[list]) -> Layout:
    return list(map(Node._make, nodes))


def _align_layouts(pairs: pa.Array) -> pa.Array:
    return pa.array(
        [align_layout(*map(_layout, json.loads(pair))) for pair in pairs.to_pylist()],
        pa.list_(pa.int64()),
    )


def _classify_nodes(forms: pa.Array) -> pa.Array:
    def classify(form: dict) -> list[int]:
        layout = _layout(json.loads(form["layout"]))
        slot_stats = [
            (
                SlotStats(pages, prose / pages, varying / pages, slot == form["lead"])
                if pages
                else SlotStats()
            )
            for slot, pages, prose, varying in form["votes"]
        ]
        node_classes = [LEFT_OUT] * len(layout)
        for index in find_content_nodes(layout, slot_stats):
            node_classes[index] = (
                SUBHEADING if layout[index].tag in HEADING_TAGS - {"h1"} else CONTENT
            )
        return node_classes

    return pa.array(
        [classify(json.loads(form)) for form in forms.to_pylist()], pa.list_(pa.int8())
    )
