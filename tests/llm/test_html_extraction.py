"""All HTML pages in these tests are synthetic."""

import random
import re
from collections import Counter, defaultdict
from html import unescape
from itertools import combinations

import pytest

from merchlake.llm.dom import parse_page
from merchlake.llm.html_extraction import (
    align_site_layouts,
    compute_slot_stats,
    extract_main_text,
    parse_pages,
)
from merchlake.llm.jobs import page_texts
from merchlake.llm.layouts import build_layout, match_trees
from tests.llm.corpora import prose, read_rows, table, with_conflicting_columns
from tests.results import assert_same_rows, rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_sentence(num_words, seed):
    return " ".join(prose(num_words, seed).split())


def extract_article_reference(html):
    blocks = re.split(
        r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
    )
    texts = (
        " ".join(unescape(re.sub(r"<[^>]*>", "", block)).split()) for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def extract_page_texts(spark, *pages):
    """Extract the main text of each page, assigning every page to a separate site."""
    input_df = table(
        spark,
        (
            (page_id, f"http://site{page_id}.example/", html)
            for page_id, html in enumerate(pages)
        ),
        PAGES_SCHEMA,
    )
    return [text for _, text in rows(extract_main_text(input_df), "page_id", "text")]


def assert_site_articles(spark, **sites):
    """Generate 20 pages per site and assert that the expected article is extracted from each.

    Each site is an HTML template with numbered placeholders, followed by the placeholder
    indices or literal strings that make up its article.
    """
    pages, expected = [], {}
    for site, (template, *article_parts) in sites.items():
        for n in range(20):
            texts = [
                make_sentence(num_words, 100 * n + i)
                for i, num_words in enumerate([4, 5, 30, 30, 60, 200, 200])
            ]
            html = f"<ul><li><a href=/>{make_sentence(3, -n)}</a></ul>{template.format(*texts)}<p>All rights reserved"
            pages.append((n, f"http://{site}/{n}", html))
            expected[pages[-1][1]] = "\n\n".join(
                texts[part] if isinstance(part, int) else part for part in article_parts
            )
    actual = dict(
        rows(extract_main_text(table(spark, pages, PAGES_SCHEMA)), "url", "text")
    )
    assert {
        url.split("/")[2] for url in expected if actual[url] != expected[url]
    } == set()


def test_corpus_extraction_matches_reference(spark, small_lake):
    pages = [
        (row["page_id"], row["url"], extract_article_reference(row["html"]))
        for row in read_rows(small_lake, "pages")
    ]
    assert_same_rows(
        page_texts(spark, small_lake).collect(),
        ((*page, len(page[2])) for page in pages),
    )


def test_extracts_corpus_without_semantic_tags_or_classes(spark, small_lake):
    def obfuscate_markup(html):
        for tag, class_name in (("nav", "a"), ("article", "b"), ("footer", "c")):
            html = html.replace(f"<{tag}>", f"<div class={class_name}>").replace(
                f"</{tag}>", "</div>"
            )
        return html.replace('class="ad"', "class=d")

    pages = read_rows(small_lake, "pages")
    input_df = table(
        spark,
        (
            (page["page_id"], page["url"], obfuscate_markup(page["html"]))
            for page in pages
        ),
        PAGES_SCHEMA,
    )
    actual = dict(rows(extract_main_text(input_df), "page_id", "text"))
    assert [
        page["page_id"]
        for page in pages
        if actual[page["page_id"]] != extract_article_reference(page["html"])
    ] == []


def test_keeps_article_text_in_elements_with_boilerplate_names(spark):
    ad_html = "<div class=ad>{3}</div>"
    assert_site_articles(
        spark,
        topic=(
            ad_html
            + '<article class="post category-social"><h2>{0}</h2><p>{2}</article>',
            0,
            2,
        ),
        box=(ad_html + '<div class="post tag-comments"><h2>{0}</h2><p>{2}</div>', 0, 2),
        paper=(
            "<article><h1>{0}</h1><p>{5}<section id=related-work><h2>Work</h2><p>{2}</article>",
            0,
            5,
            "Work",
            2,
        ),
        misnamed=(
            "<div class=sidebar><h2>{0}</h2><p>{5}</p><div class=share>{1}</div></div>"
            + ad_html,
            0,
            5,
        ),
        header=("<header><h1>{0}</h1><p>{1}</header><div><p>{5}</div>", 0, 5),
    )


def test_keeps_all_content_slots(spark):
    lead_template = "<div class=lead>{%d}</div><div class=body><p>{5}<p>{6}</div>"
    multipart_templates = {
        count: "<div><p>{5}</div>" + "<div><p>{1}</div>" * (count - 1)
        for count in (2, 12, 13)
    }
    assert_site_articles(
        spark,
        main=("<main><h1>{0}</h1>" + lead_template % 1 + "</main>", 0, 1, 5, 6),
        titled=("<div class=x><h2>{0}</h2>" + lead_template % 1 + "</div>", 0, 1, 5, 6),
        untitled=("<div class=x>" + lead_template % 2 + "</div>", 2, 5, 6),
        bare=("<h1>{0}</h1>" + lead_template % 2, 0, 2, 5, 6),
        **{
            f"parts{count}": (f"<div id=x>{html}</div>", 5, *[1] * (count - 1))
            for count, html in multipart_templates.items()
        },
    )


def test_markup_distinguishes_slots_with_similar_variability(spark):
    article = "<article><h1>{0}</h1><p>{1}</article>"
    noisy_html = "<div class=ad>{2}</div><div><h1>{0}</h1><p>{3}<div id=comments><p>{4}</div></div>"
    assert_site_articles(
        spark,
        replies=(article + "<div class=replies><p>{5}<p>{6}</div>", 0, 1),
        unnamed=(article + "<div class=x><p>{5}<p>{6}</div>", 0, 1),
        plain=(
            "<div><h1>{0}</h1><p>{1}</div><div class=js-comments><p>{5}</div>",
            0,
            1,
        ),
        teaser=("<div><h1>{0}</h1><p>{5}</div><article><p>{2}</article>", 0, 5),
        empty=("<article></article><footer>{5}</footer>",),
        **{
            f"deep{depth}": ("<div>" * depth + noisy_html + "</div>" * depth, 0, 3)
            for depth in (60, 64, 3000)
        },
    )


def test_keeps_article_shared_by_near_duplicate_pages(spark):
    story = make_sentence(80, 1)
    other_story = make_sentence(80, 2)
    view_count_pages = [
        f"<div class=x><h1>Title</h1><p>{story}</div><div class=y>Views {n}</div>"
        for n in range(4)
    ]
    ad_pages = [
        f"<div class=ad>{make_sentence(30, n)}</div><div><p>{story if n else other_story}</div>"
        for n in range(5)
    ]
    pages = [
        (n, f"http://{'ab'[n > 3]}.example/", html)
        for n, html in enumerate(view_count_pages + ad_pages)
    ]
    actual = rows(
        extract_main_text(table(spark, pages, PAGES_SCHEMA)), "page_id", "text"
    )
    assert [text for _, text in actual] == [f"Title\n\n{story}"] * 4 + [other_story] + [
        story
    ] * 4


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_cross_page_comparison_extracts_article_from_non_semantic_markup(
    request, session
):
    pages, expected = [], []
    for n in range(120):
        paragraphs = [
            f"Story {n}",
            *(make_sentence(25, 10 * n + k) for k in range(1 + n % 4)),
        ]
        paragraphs += ["A stock phrase."] * (n % 2)
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        html = (
            f"<div><p>{make_sentence(400, -1)}</p></div>"
            + "<div>Only on some pages</div>" * (n % 3 == 0)
            + f"<div class=x1><div class=k>{body}<p>Thanks for reading!</p></div><div class=q>Buy item {n}</div></div>"
            + f"<div><ul><li><a href=/>{make_sentence(200, -n)}</a></ul></div><div>Rendered in {n} ms</div>"
        )
        pages.append(
            (n, f"https://user@{'Hot' if n > 5 else 'small'}.example:443/{n}", html)
        )
        expected.append((n, "\n\n".join(paragraphs)))
    input_df = with_conflicting_columns(
        table(request.getfixturevalue(session), pages, PAGES_SCHEMA)
    )
    assert rows(extract_main_text(input_df), "page_id", "text") == expected


def test_template_detection_is_per_site_and_ignores_duplicate_pages(spark):
    pages = [
        (n, "http://a.example/", f"<p>Welcome</p><p>Own text {n}</p>") for n in range(3)
    ]
    pages += [(3, "http://b.example/", "<p>Welcome</p><p>One article</p>")] * 5
    pages += [
        (n, "http://c.example/", f"<p>Shared part</p><p>Version {n}</p>")
        for n in (4, 5)
    ]
    assert rows(
        extract_main_text(table(spark, pages, PAGES_SCHEMA)), "page_id", "text"
    ) == [
        *((n, f"Own text {n}") for n in range(3)),
        *[(3, "Welcome\n\nOne article")] * 5,
        *((n, f"Shared part\n\nVersion {n}") for n in (4, 5)),
    ]


def test_keeps_text_of_page_with_outlier_layout(spark):
    pages = [
        (n, "http://a.example/", f"<div id=story><p>Story {n}</p></div><p>Imprint</p>")
        for n in range(9)
    ]
    pages.append(
        (
            9,
            "http://a.example/",
            "<ul><li><a href=/>Home</a></ul><table><tr><td>Odd one</table><p>Imprint",
        )
    )
    actual = rows(
        extract_main_text(table(spark, pages, PAGES_SCHEMA)), "page_id", "text"
    )
    assert actual[-2:] == [(8, "Story 8"), (9, "Odd one")]


def test_keeps_headline_above_article_and_drops_site_name(spark):
    template = "<h1>Site</h1><div id=top><h1>On {0}</h1><p>{0} min</div><div id=text><h2 id=related-work>A{0}</h2><p>{1}"
    pages = [
        (n, "http://a.example/", template.format(n, make_sentence(30, n)))
        for n in range(3)
    ]
    actual = rows(
        extract_main_text(table(spark, pages, PAGES_SCHEMA)), "page_id", "text"
    )
    assert actual == [
        (n, f"On {n}\n\nA{n}\n\n{make_sentence(30, n)}") for n in range(3)
    ]


def test_cleans_single_page_using_markup_heuristics(spark):
    html = """<html><head><title>Tab</title><style>p {}</style><script>let end = "</p>";</script></head>
        <body class="has-sidebar"><form><header><h1>Site</h1></header><nav>Menu</nav><div id="cookieNotice">Accept</div>
        <main><article><header><h1>Fish &amp;  chips</h1><p>By a cook</p></header><!-- note -->
        <p>Caf&eacute; <b>bo</b>ld&nbsp;and<br>broken <a href="/">link</a>&#33;<div class="ad-slot">Buy</div>
        <ul><li>One<li>Two<ol><li>Deep</ol></ul><p hidden>Unseen<p>1 &lt; 2<button>Like</button></p>
        <section id="comments"><article><h1>First</h1><p>Nice</p></article></section></article></main>
        <aside>More</aside><footer>Imprint</footer></form>"""
    assert extract_page_texts(spark, html) == [
        "Fish & chips\n\nCafé bold and broken link!\n\nOne\n\nTwo\n\nDeep\n\n1 < 2"
    ]


def test_handles_malformed_deeply_nested_and_very_long_pages(spark):
    paragraphs = [f"Paragraph {n}" for n in range(30_000)]
    expected_by_html = {
        "plain text": "plain text",
        "</div></p>stray<![odd]> tags<p>cut <a hr": "stray tags\n\ncut",
        "<b><p>across</b> blocks</p><script>never closed": "across blocks",
        "<div><span>" * 5000 + "deep": "deep",
        "".join(f"<div>{text}</div>" for text in paragraphs): "\n\n".join(paragraphs),
    }
    assert extract_page_texts(spark, *expected_by_html) == list(
        expected_by_html.values()
    )


def test_handles_nulls_and_empty_input(spark):
    pages = [
        (1, "http://a.example/", None),
        (2, "http://a.example/", ""),
        (3, "not a url", "<p>x"),
        (None, None, None),
    ]
    pages += [(n, None, f"<p>Same</p><p>{n}</p>") for n in (4, 5, 6)]
    result_df = page_texts(spark, {"pages": table(spark, pages, PAGES_SCHEMA)})
    expected_texts = ["", "", "x", "", "Same\n\n4", "Same\n\n5", "Same\n\n6"]
    assert_same_rows(
        result_df.collect(),
        ((*page[:2], text, len(text)) for page, text in zip(pages, expected_texts)),
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    left, right = (
        build_layout(parse_page(html)[0])[0]
        for html in (
            "<div><h1></h1><p></div><pre></pre>",
            "<pre></pre><div><p></div><div><h1></h1><p></div>",
        )
    )
    weight, pairs = match_trees(left, right)
    assert (weight, sorted(pairs)) == (8, [(0, 0), (1, 4), (2, 5), (3, 6)])


def make_random_html(rng, depth=3):
    tags = (
        rng.choice(["div", "div class=a", "section", "ul"])
        for _ in range(rng.randint(0, depth))
    )
    text = rng.choice(["", "fixed", "fixed", "<a>link</a>", f"own {rng.randrange(9)}"])
    return text + "".join(
        f"<{tag}>{make_random_html(rng, depth - 1)}</{tag.split()[0]}>" for tag in tags
    )


def test_tree_matching_agrees_with_brute_force():
    def compute_max_weight(left_node, right_node):
        if left[left_node].tag != right[right_node].tag:
            return 0
        left_children = [
            node for node in range(1, len(left)) if left[node].parent == left_node
        ]
        right_children = [
            node for node in range(1, len(right)) if right[node].parent == right_node
        ]
        sizes = range(len(left_children) + 1)
        matchings = (
            (a, b)
            for size in sizes
            for a in combinations(left_children, size)
            for b in combinations(right_children, size)
        )
        return (
            1
            + (left[left_node].names == right[right_node].names)
            + max(sum(map(compute_max_weight, a, b)) for a, b in matchings)
        )

    rng = random.Random(1)
    for _ in range(300):
        left, right = (
            build_layout(parse_page(make_random_html(rng, 4))[0])[0] for _ in range(2)
        )
        weight, pairs = match_trees(left, right)

        assert (
            weight
            == compute_max_weight(0, 0)
            == sum(1 + (left[a].names == right[b].names) for a, b in pairs)
        )
        assert all(
            (left[a].parent, right[b].parent) in pairs and left[a].tag == right[b].tag
            for a, b in pairs
        )
        assert sorted(pairs) == sorted(pairs, key=lambda pair: pair[1])


def test_slot_stats_match_reference(scattered):
    rng = random.Random(2)
    pages = [
        (
            n,
            f"//{rng.choice('aaaabbcdefgh')}",
            "<p>fixed</p>" + make_random_html(rng, 2),
        )
        for n in range(60)
    ]
    parsed_df = parse_pages(table(scattered, pages + pages[:9], PAGES_SCHEMA), None)
    layouts_df = align_site_layouts(parsed_df, None)

    slots_df, sites_df = compute_slot_stats(parsed_df, layouts_df, None)

    slots_by_layout = dict(rows(layouts_df, "form", "slots"))
    pages_by_site = defaultdict(dict)
    for page in sorted(
        parsed_df.collect(), key=lambda page: (page.form, page.blocks), reverse=True
    ):
        blocks = {
            (slots_by_layout[page.form][block.node], block.text, block.prose)
            for block in page.blocks
        }
        pages_by_site[page.site][tuple(block.text for block in page.blocks)] = blocks
    expected = defaultdict(Counter)
    for distinct_pages in pages_by_site.values():
        for blocks in distinct_pages.values():
            for slot in {slot for slot, _, _ in blocks}:
                expected[slot]["pages"] += 1
        for (slot, _, size), count in Counter(
            block for blocks in distinct_pages.values() for block in blocks
        ).items():
            is_constant = count > 1 and count >= 0.75 * len(distinct_pages)
            expected[slot].update(
                prose=count * size,
                varying=size * (not is_constant),
                template=int(is_constant and count > 2),
            )
    stat_columns = ("pages", "prose", "varying", "template")
    assert_same_rows(
        slots_df.selectExpr("slot", *stat_columns[:3], "size(template)").collect(),
        ((slot, *map(counts.get, stat_columns)) for slot, counts in expected.items()),
    )
    assert (
        sum(len(site.template) for site in sites_df.collect())
        == sum(counts["template"] for counts in expected.values())
        > 0
    )
