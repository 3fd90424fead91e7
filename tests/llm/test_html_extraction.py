"""Tests for main text extraction from synthetic HTML pages."""

from __future__ import annotations

import html
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from carbontally.llm import queries
from carbontally.llm.html_blocks import parse_page
from carbontally.llm.html_choice import select_main_blocks
from carbontally.llm.html_extraction import (
    extract_main_text,
    build_suffix_array,
    hash_tokens,
)
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_tuples


def run_extraction(spark, rows, **options):
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 AS host", "2 AS text")
    return collect_sorted_tuples(
        extract_main_text(pages_df, **options), "page_id", "text"
    )


def build_non_semantic_page(seed):
    """Build a page whose markup does not distinguish boilerplate from the article."""
    return (
        f"<div>Welcome to our site</div><div>{generate_text(12, 'slogan')}</div><div><p>{generate_text(30, seed)}</p>"
        f"<div>Tell a friend</div><p>{generate_text(20, -seed)}</p></div><div>{generate_text(25, 'small print')}</div>"
    )


@pytest.mark.parametrize("depth", [1, 2, 6, 8])
def test_suffix_array_is_sorted_up_to_depth(depth):
    tokens = random.Random(depth).choices(range(3), k=500)
    order, is_new_prefix = build_suffix_array(np.array(tokens), depth)
    prefixes = [tokens[start : start + depth] for start in order]
    assert prefixes == sorted(tokens[start : start + depth] for start in range(500))
    assert is_new_prefix.tolist() == [True] + [
        previous != current for previous, current in zip(prefixes, prefixes[1:])
    ]


def test_hashes_are_equal_iff_tokens_are_equal():
    tokens = [
        b"a" * size + suffix for size in range(70) for suffix in (b"a", b"b", b"\0")
    ] * 2
    lengths = np.array([len(token) for token in tokens])
    hashes = hash_tokens(
        b"".join(tokens), np.cumsum(lengths) - lengths, lengths
    ).tolist()
    assert len(set(zip(tokens, hashes))) == len(set(hashes)) == len(set(tokens))


@pytest.mark.parametrize("shard_bytes", [4 << 20, 15_000])
def test_detects_repeated_boilerplate_without_semantic_markup(
    spark, no_broadcast, shard_bytes
):
    rows = [
        (page_id, f"https://Big.example/{page_id}", build_non_semantic_page(page_id))
        for page_id in range(1, 121)
    ]
    rows += [
        (200 + i, "http://user@big.example:80/copy", build_non_semantic_page(1))
        for i in range(40)
    ]
    expected = {
        page_id: f"{generate_text(30, page_id)}\n{generate_text(20, -page_id)}"
        for page_id in range(1, 121)
    }
    actual = run_extraction(
        spark,
        [*rows, (999, "https://other.example/", build_non_semantic_page(5))],
        shard_bytes=shard_bytes,
    )
    assert actual[:-1] == [
        (page_id, expected.get(page_id, expected[1])) for page_id, _, _ in rows
    ]
    assert actual[-1][1].startswith("Welcome to our site")


@pytest.mark.parametrize("shard_pages", [400, 4])
def test_removes_notice_repeated_on_three_distinct_pages_of_large_host(
    spark, shard_pages
):
    notice = generate_text(20, "notice")
    quote = generate_text(20, "quoted")
    bodies = [
        [generate_text(30, page_id), *[quote] * (page_id in (3, 4))]
        for page_id in range(100)
    ]
    bodies += [bodies[3]] * 20
    rows = [
        (
            page_id,
            f"//a.example/{page_id}",
            "<p>" + "<p>".join([*body, *[notice] * (page_id < 3)]),
        )
        for page_id, body in enumerate(bodies)
    ]
    assert run_extraction(spark, rows, shard_pages=shard_pages) == list(
        enumerate(map("\n".join, bodies))
    )


def test_article_boilerplate_removal_is_independent_of_sharding(spark):
    boilerplate = generate_text(10, "plea")
    quote = generate_text(10, "quoted")
    bodies = [
        [generate_text(60, page_id), *[quote] * (page_id < 89)]
        for page_id in range(100)
    ]
    rows = [
        (
            page_id,
            "//a.example",
            "<article><p>" + "<p>".join([*body, *[boilerplate] * (page_id >= 10)]),
        )
        for page_id, body in enumerate(bodies)
    ]
    assert run_extraction(spark, rows, shard_pages=8) == list(
        enumerate(map("\n".join, bodies))
    )


def test_handles_edge_case_rows_in_single_page_shards(spark):
    rows = [
        (1, "//a", None),
        (2, "//a", ""),
        (3, "//a", "<p>short"),
        (4, "//b", None),
        (5, "//b", None),
    ]
    assert run_extraction(spark, rows, shard_pages=1) == [
        (1, ""),
        (2, ""),
        (3, "short"),
        (4, ""),
        (5, ""),
    ]


def test_removes_article_blocks_only_if_on_nearly_every_page_of_host(spark):
    quote = generate_text(40, "quoted")
    boilerplate = "Please share this story with your friends"
    bodies = [
        [generate_text(60, page_id), *[quote] * (page_id % 2)] for page_id in range(20)
    ]
    rows = [
        (
            page_id,
            "//a.example",
            f"<article><p>{'<p>'.join([*body, boilerplate])}</article>",
        )
        for page_id, body in enumerate(bodies)
    ]
    near_duplicates = [[quote, f"edition {i}"] for i in range(10)]
    rows += [
        (20 + i, "//b.example", f"<article><p>{'<p>'.join(body)}")
        for i, body in enumerate(near_duplicates)
    ]
    assert run_extraction(spark, rows) == list(
        enumerate(map("\n".join, bodies + near_duplicates))
    )


def test_removes_non_repeated_boilerplate_using_markup(spark):
    page = """<html><head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a>Home<li><a>News</ul></nav>
        <div class="cookieBanner">We use cookies</div><!-- note --><p>Stray line
        <main><article><header><h1>Fish &amp; <i>chips</i></h1><p>By nobody</header>
        <p><b>One&#32;two\n three<br>four <span class="ad">Buy!</span>five
        <p class="ad-slot">Buy more<p>caf&eacute;&nbsp;&lt;b&gt;
        <ul><li>first<li><a href="/">second</a></ul><form><p>Sign up<input></form><p hidden>Secret</p>
        <section id="comments"><article><p>First!</article></section></article><aside>Also read</aside></main>
        <footer>Small print</footer>"""
    assert run_extraction(spark, [(1, "//a.example", page)]) == [
        (1, "Fish & chips\nOne two three four five\ncafé <b>\nfirst\nsecond")
    ]


def test_malformed_html_does_not_raise():
    rng = random.Random(1)
    fragments = [
        "<",
        ">",
        "</",
        "<!",
        "<![",
        "]]>",
        "<!--",
        "-->",
        "<p",
        "<a",
        "<script>",
        "&#",
        "&#x",
        "9" * 5000,
        '"',
        "=",
        " x",
        "\x00",
    ]
    for _ in range(3000):
        select_main_blocks(parse_page("".join(rng.choices(fragments, k=12))))
    assert parse_page("<div>" * 50_000 + "<a>deep</a>").blocks == [
        ("div", "deep", 0, True)
    ]
    assert select_main_blocks(parse_page("<form><article>" * 20_000 + "deep")) == [0]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, "long")
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no host", "plain"),
        (3, "//a", f"<p>{long_text}"),
        *[(4, "//a", "<p>twice")] * 2,
    ]
    assert run_extraction(spark, rows) == [
        (None, "plain"),
        (1, ""),
        (2, ""),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
    ]
    assert run_extraction(spark, []) == []


LAYOUTS = [
    '<article class="post comments-open"><h1>{title}</h1><p>{story}</article>',
    '<article class="post sponsored"><h2>{title}</h2><p>{story}</article><footer>{other}</footer>',
    '<div class="wrap sidebar-right"><article><h1>{title}</h1><p>{story}</article><div class="sidebar">{other}</div>',
    '<p>{other}<div class="sidebar"><article><h2>{title}</h2><p>{story}</article></div>',
    '<h1>{title}</h1><div class="sidebar-left"><p>{story}</div>',
    "<body><form><nav>{other}</nav><article><h1>{title}</h1><p>{story}</article></form>",
    "<main><h1>{title}</h1><p>{story}</main><article><p>{other}</article>",
    "<main><h2>{title}</h2><p>{story}<article><p>{other}</article></main>",
    "<main><h1>{title}</h1><article><p>{story}</article></main>",
    '<article><h2 class="section-header">{title}</h2><p>{story}</article>',
    "<body><header><h1>Site</h1></header><div><header><h1>{title}</h1><p>{other}</header><p>{story}</div>",
    '<div class="page-widget"><h1>{title}</h1></div><div class="page-widget"><p>{story}</div>',
    '<div><h2>{title}</h2><p>{story}</div><div id="comments"><article><p>{other} {story} {story}</article></div>',
    "<nav><a>Home</a><main><h1>{title}</h1><p>{story}",
]


@pytest.mark.parametrize("pages_per_host", [1, 12])
def test_preserves_main_text_regardless_of_wrapper_elements(spark, pages_per_host):
    rows, expected = [], []
    for page_id in range(pages_per_host * len(LAYOUTS)):
        texts = {
            "title": generate_text(5, -page_id),
            "story": generate_text(80, page_id),
            "other": generate_text(12, f"other {page_id}"),
        }
        rows.append(
            (
                page_id,
                f"//{page_id % len(LAYOUTS)}.example",
                LAYOUTS[page_id % len(LAYOUTS)].format(**texts),
            )
        )
        expected.append((page_id, f"{texts['title']}\n{texts['story']}"))
    assert run_extraction(spark, rows) == expected


def test_near_duplicate_pages_keep_content_and_drop_boilerplate_in_any_container(spark):
    rows, expected = [], []
    for tag in ("main", "div", "article"):
        for i in range(303):
            body = (
                [generate_text(60, "story"), f"edition {i}"]
                if i < 3
                else [generate_text(60, i)]
            )
            page = f"<{tag}><p>{'<p>'.join(body)}<p>{generate_text(20, 'plea')}</{tag}><div>{generate_text(150, 'small print')}"
            expected.append((len(rows), "\n".join(body)))
            rows.append((len(rows), f"//{tag}.example", page))
    assert run_extraction(spark, rows) == expected


@pytest.mark.parametrize(("shard_pages", "waves"), [(400, 2), (7, 3)])
def test_repeated_block_removal_matches_naive_ngram_search(spark, shard_pages, waves):
    rng = random.Random(4)
    pool = [generate_text(30, f"pool {i}").split() for i in range(40)]

    def sample_snippet():
        start, words = rng.randrange(20), rng.choice(pool)
        return " ".join(
            words[start : start + rng.randint(2, 14)]
            + [f"x{rng.random()}"] * rng.randint(0, 1)
        )

    bodies = [
        [
            sample_snippet(),
            sample_snippet(),
            generate_text(90, page_id),
            sample_snippet(),
        ]
        for page_id in range(240)
    ]
    page_tokens = [
        [token for text in body for token in ("<", *text.split(), ">")]
        for body in bodies
    ]
    pages_by_host_ngram = defaultdict(set)
    for page_id, tokens in enumerate(page_tokens):
        for start in range(len(tokens) - 5):
            pages_by_host_ngram[page_id % 2, *tokens[start : start + 6]].add(page_id)

    def iter_unique_blocks(page_id):
        tokens, block_start = page_tokens[page_id], 1
        repeat_starts = [
            start
            for start in range(len(tokens))
            if len(pages_by_host_ngram[page_id % 2, *tokens[start : start + 6]]) > 2
        ]
        repeated_positions = {
            start + offset for start in repeat_starts for offset in range(6)
        }
        for text in bodies[page_id]:
            num_words = len(text.split())
            if (
                len(
                    repeated_positions.intersection(
                        range(block_start, block_start + num_words)
                    )
                )
                < 0.9 * num_words
            ):
                yield text
            block_start += num_words + 2

    rows = [
        (page_id, f"//{page_id % 2}.example", "<p>" + "<p>".join(body))
        for page_id, body in enumerate(bodies)
    ]
    expected = [
        (page_id, "\n".join(iter_unique_blocks(page_id)))
        for page_id in range(len(bodies))
    ]
    assert run_extraction(spark, rows, shard_pages=shard_pages, waves=waves) == expected
    assert sum(text.count("\n") < 3 for _, text in expected) > 20


def article(page_html):
    inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
        for part in re.split("</?(?:p|h1)>", inner_html)
    )
    return "\n".join(filter(None, blocks))


def test_extracts_articles_from_sample_pages(spark, data_root):
    pages = (
        pq.read_table(data_root / "sf0.1" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    expected = [
        (page["page_id"], page["url"], text := article(page["html"]), len(text))
        for page in pages
    ]
    assert (
        collect_sorted_tuples(
            queries.page_texts(spark, str(data_root / "sf0.1")),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )


def test_removes_repeated_boilerplate_from_sample_pages_without_semantic_markup(
    spark, data_root
):
    pages = (
        pq.read_table(data_root / "sf0.1" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    rows = []
    page_boilerplate = []
    articles_by_section = defaultdict(set)
    for page in pages:
        non_semantic_html = re.sub(
            r"<(/?)(?:nav|article|footer|div|h1|ul|li)\b[^>]*>",
            r"<\1div>",
            page["html"],
        )
        rows.append(
            (
                page["page_id"],
                page["url"],
                re.sub(r"</?a\b[^>]*>", "", non_semantic_html),
            )
        )
        # Collect the lines of the menu, ad and footer, skipping sections below the minimum repeat length.
        sections = re.findall(
            "(?s)<nav>.*</nav>|<div.*</div>|<footer>.*</footer>", page["html"]
        )
        section_lines = [
            tuple(block.text for block in parse_page(section).blocks)
            for section in sections
        ]
        page_boilerplate.append(
            {
                (page["url"].split("/")[2], lines)
                for lines in section_lines
                if len(" ".join(lines).split()) > 3
            }
        )
        for section in page_boilerplate[-1]:
            articles_by_section[section].add(article(page["html"]))
    article_lines = [set(article(page["html"]).split("\n")) for page in pages]
    quoted_lines = {
        line
        for line, count in Counter(
            line for lines in article_lines for line in lines
        ).items()
        if count > 2
    }
    all_text = "\n".join(line for lines in article_lines for line in lines)

    def is_near_duplicate(line):
        words = line.split()
        return len(words) >= 25 and any(
            all_text.count(" ".join(words[start : start + 8])) > 2
            for start in range(17)
        )

    true_positives = false_positives = 0
    for expected_lines, sections, (_, text) in zip(
        article_lines, page_boilerplate, run_extraction(spark, rows)
    ):
        extracted_lines = set(text.split("\n"))
        boilerplate_lines = {
            line
            for section in sections
            if len(articles_by_section[section]) > 2
            for line in section[1]
        } - expected_lines
        # Only near-duplicate pages retain boilerplate, and only when it is about as rare as their article text.
        assert not boilerplate_lines & extracted_lines or any(
            map(is_near_duplicate, expected_lines)
        )
        true_positives += len(boilerplate_lines - extracted_lines)
        # Without an <article> tag, a line quoted by several articles is indistinguishable from boilerplate.
        false_positives += len(expected_lines - extracted_lines - quoted_lines)
    assert (
        true_positives > 5000 and false_positives < sum(map(len, article_lines)) / 1000
    )
