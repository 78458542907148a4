"""Tests for wrapper inference on synthetic sites and for text extraction against each page's source article."""

from __future__ import annotations

import html
import random
import re
from functools import reduce

import pytest

from tenurekit.llm import queries, wrappers
from tenurekit.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from tenurekit.llm.html_tokens import parse_html
from tests.llm import corpus
from tests.llm.corpus import random_text
from tests.support import sample_dir, collect_sorted


def induce_wrapper(*pages):
    return reduce(
        wrappers.generalise,
        (wrappers.build_page_wrapper(parse_html(page)) for page in pages),
    )


def article_blocks(number):
    return [
        random_text(number, 5),
        *(random_text(100 * number + i, 60) for i in range(1, 3 + number % 3)),
    ]


def unmarked_site(number):
    """Build a page without semantic markup, whose template can only be detected by comparing pages."""
    title, *paragraphs = article_blocks(number)
    menu = "".join(
        f"<li><a href='/{i}'>{random_text(number + i, 1)}</a>"
        for i in range(3 + number % 4)
    )
    notice = "<div>We store small files on your device.</div>" * (number % 2)
    body = "".join(f"<p>{text}" for text in paragraphs)
    return (
        f"{notice}<div><ul>{menu}</ul></div><div><div><h1>{title}</h1>{body}<div>Thanks for reading</div></div>"
        f"<div><h3>Elsewhere</h3><p>{random_text(-number, 25)}</div></div><div>All rights reserved</div>"
    )


def marked_site(number):
    title, *paragraphs = article_blocks(number)
    advert = f"<div class='inlineAd'>{random_text(7 * number, 9)}</div>"
    body = advert.join(f"<p>{text}</p>" for text in paragraphs)
    comments = "".join(
        f"<article><p>{random_text(-number - i, 200)}</p></article>"
        for i in range(number % 3)
    )
    return (
        f"<body class='has-sidebar'><form><header><h1>Site</h1></header><div class='with-sidebar' id='p{number}'><main>"
        f"<article><header><h1>{title}</h1></header>{body}</article><section id='comments'>{comments}</section></main>"
        f"<aside>{random_text(3 * number, 300)}</aside></div><form><label>Mail</label></form></form></body>"
    )


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>x</p>", "<h1>a</h1><p>y</p>"], "<h1>#fixed</><p>#slot</>"),
        (
            ["<h1>a</h1><p>x</p>", "<h1>a</h1><h2>b</h2><p>x</p>"],
            "<h1>#fixed</>(<h2>#fixed</>)?<p>#fixed</>",
        ),
        (
            ["<h1>a</h1><h2>b</h2><p>x</p>", "<h1>a</h1><p>x</p>"],
            "<h1>#fixed</>(<h2>#fixed</>)?<p>#fixed</>",
        ),
        (
            ["<p>a<p>b<h2>z</h2>", "<p>c<p>d<p>e<p>f<h2>z</h2>"],
            "(<p>#slot</>)+<h2>#fixed</>",
        ),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "((<dt>#slot</>)?(<dd>#slot</>)?)+"),
    ],
    ids=[
        "slot",
        "optional in the page",
        "optional in the wrapper",
        "repeated",
        "repeated pair",
    ],
)
def test_mismatches_generalise_the_wrapper(pages, expression):
    assert (
        wrappers.from_json(wrappers.to_json(induce_wrapper(*pages))).expression()
        == f"<body>{expression}</>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a \n\t<b>b</b>c&amp;lt;&#233;&#x1F600;<br>d <p>e", "a bc&lt;é😀 d\ne"),
        (
            "<script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='a>b'>1 < 2</P></i></div>",
            "1 < 2",
        ),
        (
            "<p>seen</p><div hidden>no</div><div style='display: none'>no</div><script>unclosed",
            "seen",
        ),
        ("no markup", "no markup"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<a " * 50_000, ""),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\ufffd"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=[
        "blocks",
        "unseen",
        "hidden",
        "plain",
        "deep",
        "unclosed tags",
        "long references",
        "no article",
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_page_text(page, None)
        == extract_page_text(
            page, wrappers.from_json(wrappers.to_json(induce_wrapper(page)))
        )
        == text
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page = "<div><h1>Title</h1><p>The one and only article of this site</p></div>"
    assert (
        extract_page_text(page, induce_wrapper(*[page] * 9))
        == "Title\nThe one and only article of this site"
    )


def test_keeps_recurring_headings_and_linked_paragraphs_in_article():
    pages = [
        f"<article><h2>Method</h2><p><a href=x>{random_text(n, 9)}</a></p><div>Print</div></article>"
        for n in range(5)
    ]
    assert (
        extract_page_text(pages[0], induce_wrapper(*pages))
        == f"Method\n{random_text(0, 9)}"
    )


def test_infers_one_wrapper_per_host_across_partitions(spark, monkeypatch, as_if_large):
    monkeypatch.setattr("tenurekit.llm.html_extraction.FAN_IN", 2)
    monkeypatch.setattr("tenurekit.llm.html_extraction.PAGES_PER_PART", 4)
    sites = {"plain.test": unmarked_site, "Marked.test": marked_site}
    rows = [
        (n, f"https://{host}/{n}", site(n))
        for host, site in sites.items()
        for n in range(1, 31)
    ]
    pages_df = spark.createDataFrame(corpus.pages_table(rows)).repartition(5)
    wrappers_df = infer_wrappers(pages_df)
    assert [
        (host, wrappers.from_json(wrapper_json).seen)
        for host, wrapper_json in collect_sorted(wrappers_df)
    ] == [
        ("marked.test", 30),
        ("plain.test", 30),
    ]
    expected = sorted((n, "\n".join(article_blocks(n))) for n, _, _ in rows)
    assert (
        collect_sorted(extract_main_text(pages_df, wrappers_df), "page_id", "text")
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 6])
def test_removes_boilerplate_from_pages_with_long_menus(spark, monkeypatch, partitions):
    monkeypatch.setattr("tenurekit.llm.html_extraction.FAN_IN", 2)
    monkeypatch.setattr("tenurekit.llm.html_extraction.PAGES_PER_PART", 4)
    menus = {
        "alike.test": "".join(
            f"<li><a href='/{i}'>{random_text(i, 1)}</a>" for i in range(600)
        ),
        "named.test": "".join(
            f"<li class='{random_text(i, 4)}'><a href='/{i}'>{random_text(i, 1)}</a>"
            for i in range(600)
        ),
    }
    rows = [
        (n, f"https://{host}/{n}", unmarked_site(n).replace("<ul>", f"<ul>{menu}"))
        for host, menu in menus.items()
        for n in range(1, 13)
    ]
    pages_df = spark.createDataFrame(corpus.pages_table(rows)).repartition(partitions)
    expected = sorted((n, "\n".join(article_blocks(n))) for n, _, _ in rows)
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == expected


def test_single_page_elements_are_pruned_from_wrapper_but_kept_in_text():
    pages = {
        n: unmarked_site(n).replace("<h1>", f"<h1 class='{random_text(n, 7)}'>")
        for n in range(1, 301)
    }
    inducer = wrappers.WrapperInducer()
    for page in pages.values():
        inducer.add(wrappers.build_page_wrapper(parse_html(page)))
    wrapper = wrappers.without_one_offs(inducer.finish())
    assert wrapper.seen == 300 and wrapper.size() < 30
    assert [extract_page_text(page, wrapper) for page in pages.values()] == [
        "\n".join(article_blocks(n)) for n in pages
    ]


def test_pruning_does_not_merge_terms_across_a_gap():
    wrapper = wrappers.without_one_offs(
        induce_wrapper("<p>before<h1>once</h1><p>after")
    )
    assert wrappers.match(
        wrapper.children, parse_html("<h1>once</h1><p>after").children
    ) == [None, wrapper.children[2]]


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in corpus.read_sample_table("pages").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(queries.page_texts(spark, sample_dir("sf0.01"))) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    blocks = [random_text(i, 5) for i in range(5_000)]
    rows = [
        (1, None, None),
        (2, "x", ""),
        (None, None, "<p>é😀"),
        *[(3, "http://a/", "<p>" + "<p>".join(blocks))] * 2,
    ]
    pages_df = spark.createDataFrame(
        corpus.with_conflicting_columns(corpus.pages_table(rows))
    )
    long_text = "\n".join(blocks)
    expected = [
        (None, "é😀", 2),
        (1, "", 0),
        (2, "", 0),
        *[(3, long_text, len(long_text))] * 2,
    ]
    assert (
        collect_sorted(extract_main_text(pages_df), "page_id", "text", "n_chars")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def misleading_names(n):
    title, first, *rest = blocks = article_blocks(n)
    inner_html = f"<section id='related-work'><p>{first}</p></section><h2 id='market-share'>Share</h2>{paragraphs(rest)}"
    page = f"<article class='post tag-social'><h2>{title}</h2>{inner_html}<p class='share-links'>{n} likes</p></article>"
    return page, [*blocks[:2], "Share", *rest]


def lead_body_and_close(n):
    (title, *body), lead, closing = (
        article_blocks(n),
        random_text(-n, 15),
        random_text(-n - 999, 12),
    )
    opening = (
        f"<div class='lead'><h1>{title}</h1><p>{lead}</div>"
        if n % 2
        else f"<div class='lead'><p>{lead}</div>"
    )
    page = f"<main>{opening}<div class='body'>{paragraphs(body)}</div><div class='end'><p>{closing}</div></main>"
    return page, [title] * (n % 2) + [lead, *body, closing]


def table_and_sources(n):
    (title, *body), source = article_blocks(n), random_text(-n, 4)
    table = f"<table><tr><th>Year<th>Count<tr><td>{1900 + n}<td>{n}</table><ul><li><a href=x>{source}</a></ul>"
    blocks = [title, *body, "Year", "Count", str(1900 + n), str(n), source]
    return f"<article><h1>{title}</h1>{paragraphs(body)}{table}</article>", blocks


def unmarked_comments(n):
    title, *body = blocks = article_blocks(n)
    comments = "".join(
        f"<div><div>reader {n}-{i}</div><p>{random_text(-9 * n - i, 70)}</div>"
        for i in range(n % 7)
    )
    return (
        f"<div><div><h1>{title}</h1>{paragraphs(body)}</div><div>{comments}</div></div>",
        blocks,
    )


def comments_among_the_paragraphs(n):
    title, *body = blocks = article_blocks(n)
    comments = "".join(
        f"<div><div>reader {n}-{i}</div><p>{random_text(-9 * n - i, 70)}</div>"
        for i in range(n % 4)
    )
    return f"<div><h1>{title}</h1>{paragraphs(body)}{comments}</div>", blocks


def optional_notice_and_footer_line(n):
    title, *body = blocks = article_blocks(n)
    page_blocks = [
        *body[: n % 3],
        *["Subscribe to read more."] * (n % 2),
        *body[n % 3 :],
        "Printed on recycled pixels.",
    ]
    return f"<h1>{title}</h1>{paragraphs(page_blocks)}", blocks


def small_section_of_a_large_host(n):
    title, *body = blocks = article_blocks(n)
    section, boilerplate = (
        ("recipes", "<p>All measures are metric.") if n % 20 == 0 else ("news", "")
    )
    return (
        f"<div class='{section}'><h1>{title}</h1>{paragraphs(body)}{boilerplate}</div>",
        blocks,
    )


def deeply_nested(n):
    return "<div>" * 150 + marked_site(n), article_blocks(n)


def a_class_for_every_two_pages(n):
    return unmarked_site(n).replace(
        "<div><h1>", f"<div class='{random_text(n // 2, 5)}'><h1>"
    ), article_blocks(n)


HARD_SITES = (
    misleading_names,
    lead_body_and_close,
    table_and_sources,
    unmarked_comments,
    comments_among_the_paragraphs,
    optional_notice_and_footer_line,
    small_section_of_a_large_host,
    deeply_nested,
    a_class_for_every_two_pages,
)


@pytest.fixture(scope="module")
def hard_pages(spark):
    rows = [
        (n, f"https://{site.__name__}/", site(n)[0])
        for site in HARD_SITES
        for n in range(1, 81)
    ]
    return spark.createDataFrame(corpus.pages_table(rows))


@pytest.fixture(scope="module")
def hard_wrappers(hard_pages):
    return infer_wrappers(hard_pages.repartition(1))


@pytest.fixture(scope="module")
def hard_texts(hard_pages, hard_wrappers):
    return collect_sorted(
        extract_main_text(hard_pages, hard_wrappers), "page_id", "url", "text"
    )


@pytest.mark.parametrize("site", HARD_SITES)
def test_extracts_only_article_text_from_hard_sites(hard_texts, site):
    actual = [
        text.split("\n")
        for _, url, text in hard_texts
        if url == f"https://{site.__name__}/"
    ]
    assert actual == [site(n)[1] for n in range(1, 81)]


@pytest.mark.parametrize("partitions", [4, 211])
def test_wrappers_are_independent_of_partitioning(
    hard_pages, hard_wrappers, partitions
):
    assert collect_sorted(
        infer_wrappers(hard_pages.repartition(partitions))
    ) == collect_sorted(hard_wrappers)


def test_extraction_is_unchanged_when_wrappers_exceed_broadcast_limit(
    hard_pages, hard_wrappers, hard_texts, monkeypatch
):
    monkeypatch.setattr("tenurekit.llm.html_extraction.fits_broadcast", lambda _: False)
    monkeypatch.setattr("tenurekit.llm.html_extraction.PAGES_PER_PART", 7)
    assert (
        collect_sorted(
            extract_main_text(hard_pages, hard_wrappers), "page_id", "url", "text"
        )
        == hard_texts
    )


def test_wrapper_size_is_bounded_with_varying_css_classes(hard_wrappers):
    assert (
        wrappers.from_json(
            dict(collect_sorted(hard_wrappers))["a_class_for_every_two_pages"]
        ).size()
        < 30
    )


def test_removes_inline_ads_and_hidden_text():
    page = "<p>a <ins class='ad'>buy <ins>it</ins> now</ins>b<span hidden>x</span> <img class='ad'>c<b hidden>y<p>d"
    assert extract_page_text(page, None) == "a b c\nd"


def test_detects_repeated_record_with_many_fields():
    record = "".join(f"<x{field}>{field}</x{field}>" for field in range(40))
    (group,) = induce_wrapper(record, record * 3).children
    assert (
        group.label == wrappers.GROUP
        and [member.seen for member in group.members] == [4] * 40
    )


@pytest.mark.parametrize("seed", range(40))
def test_wrapper_regex_matches_all_source_pages(seed):
    def generate_elements(depth):
        tags = rng.choices("xyz", k=rng.randint(1, 4))
        return "".join(
            f"<{tag}>{generate_elements(depth - 1) if depth * rng.randrange(2) else 'w'}</{tag}>"
            for tag in tags
        )

    rng = random.Random(seed)
    pages = [generate_elements(2) for _ in range(4)]
    pattern = re.sub("#slot|#fixed", "w", induce_wrapper(*pages).expression())
    assert all(
        re.fullmatch(pattern, f"<body>{re.sub('</.>', '</>', page)}</>")
        for page in pages
    )
