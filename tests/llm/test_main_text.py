import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portillon.llm.corpus import SCHEMAS
from portillon.llm.queries import page_texts
from portillon.llm.web.main_text import (
    BoilerplateThresholds,
    extract_main_text,
    extract_host_texts,
)
from portillon.llm.web.suffix_array import compute_token_page_counts, build_suffix_array
from tests.llm.helpers import generate_text, read_stored_rows, table


def extract_main_texts(*pages):
    return extract_host_texts(
        [page.encode() for page in pages], BoilerplateThresholds()
    )


def make_page_without_markup_hints(site_id, article):
    """Build a page with no semantic markup, so its boilerplate is only detectable by cross-page repetition."""
    paragraphs = "".join(f"<p>{line}</p>" for line in article.split("\n"))
    return (
        f'<div class="a"><div>Home</div><div>News</div><div>{generate_text(site_id, 12)}</div></div><div class="b">{paragraphs}'
        f'</div><div class="c">{generate_text(-site_id, 150)} Page {len(article)}</div>'
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-1, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("01", max_size=25), min_size=1, max_size=5), st.integers(1, 5))
def test_token_page_counts_match_brute_force(pages, ngram_size):
    def expected_page_count(page, position):
        ngrams = [
            page[start : start + ngram_size]
            for start in range(max(position - ngram_size + 1, 0), position + 1)
        ]
        return max(
            (
                sum(ngram in other for other in pages)
                for ngram in ngrams
                if len(ngram) == ngram_size
            ),
            default=1,
        )

    actual = compute_token_page_counts(
        [np.array(list(map(int, page)), int) for page in pages], ngram_size
    )
    assert [counts.tolist() for counts in actual] == [
        [expected_page_count(page, n) for n in range(len(page))] for page in pages
    ]


@pytest.mark.parametrize("shard_bytes", [2**22, 20_000])
def test_removes_host_boilerplate_without_markup_hints(spark, shard_bytes):
    articles = {
        n: f"{generate_text(100 + n, 40)}\nYes.\n{generate_text(300 + n, 25)}"
        for n in range(120)
    }
    articles[5] = articles[4]
    site_ids = {n: 1 + (n < 3) for n in articles}
    rows = [
        (
            n,
            f"http://site{site_ids[n]}.example/{n}",
            make_page_without_markup_hints(site_ids[n], article),
        )
        for n, article in articles.items()
    ]
    result_df = extract_main_text(
        table(spark, rows, SCHEMAS["pages"]), shard_bytes=shard_bytes
    )
    assert {row.page_id: row.text for row in result_df.collect()} == articles


def extract_sharded_texts(spark, pages_by_host, **options):
    """Return the extracted texts for each host, in page order."""
    rows = [
        (n, f"http://{host}.example/", page)
        for host, pages in pages_by_host.items()
        for n, page in enumerate(pages)
    ]
    extracted = sorted(
        extract_main_text(table(spark, rows, SCHEMAS["pages"]), **options).collect()
    )
    return {
        host: [row.text for row in extracted if row.url == f"http://{host}.example/"]
        for host in pages_by_host
    }


@pytest.mark.parametrize("shard_bytes", [500, 4000])
def test_boilerplate_thresholds_apply_across_all_shards_of_a_host(spark, shard_bytes):
    articles = [generate_text(100 + n, 40) for n in range(300)]
    repeated_text = generate_text(1, 12)
    plain_pages = [f'<div class="b">{article}</div>' for article in articles]
    pages_by_host = {
        "above": [
            page + f"<div>{repeated_text}</div>" * (n < 6)
            for n, page in enumerate(plain_pages)
        ],
        "below": [
            page + f"<div>{repeated_text}</div>" * (n < 2)
            for n, page in enumerate(plain_pages)
        ],
        "notice": [
            f"<article><p>{article}{f'<p>{repeated_text}' * (n < 40)}</article>"
            for n, article in enumerate(articles[:50])
        ],
        "quoted": [
            f"<article><p>{article}{f'<p>{repeated_text}' * (n < 39)}</article>"
            for n, article in enumerate(articles[:50])
        ],
    }
    expected = {
        "above": articles,
        "below": [
            article + f"\n{repeated_text}" * (n < 2)
            for n, article in enumerate(articles)
        ],
        "notice": articles[:50],
        "quoted": [
            article + f"\n{repeated_text}" * (n < 39)
            for n, article in enumerate(articles[:50])
        ],
    }
    # Add enough duplicates to span several shards; double-counting any would push the host across its threshold.
    for host, page_index in (("below", 0), ("notice", 49), ("quoted", 0)):
        pages_by_host[host] += [pages_by_host[host][page_index]] * 200
        expected[host] += [expected[host][page_index]] * 200
    assert (
        extract_sharded_texts(spark, pages_by_host, shard_bytes=shard_bytes) == expected
    )


@pytest.mark.parametrize("shard_bytes", [300, 6000])
def test_sharded_extraction_matches_unsharded(spark, shard_bytes):
    rng = random.Random(0)
    thresholds = BoilerplateThresholds(min_tokens=4, min_share=0.1, site_wide_share=0.3)

    def generate_block():
        seed = rng.randrange(rng.choice([2, 10, 1000]))
        return f'<div class="{rng.choice(["a", "b", "c", "footer"])}">{generate_text(seed, 3 + seed % 9)}</div>'

    def generate_page(wrappers):
        return rng.choice(wrappers) + "".join(
            generate_block() for _ in range(rng.randrange(7))
        )

    wrappers_by_host = {
        "bare": [""],
        "declared": ["<article>", "<main>"],
        "mixed": ["", *["<article>"] * 9],
    }
    pages_by_host = {
        host: [generate_page(wrappers) for _ in range(80)]
        for host, wrappers in wrappers_by_host.items()
    }
    actual = extract_sharded_texts(
        spark, pages_by_host, repetition=thresholds, shard_bytes=shard_bytes
    )
    for host, pages in pages_by_host.items():
        distinct_pages = sorted(set(pages))
        expected = dict(
            zip(
                distinct_pages,
                extract_host_texts(
                    [page.encode() for page in distinct_pages], thresholds
                ),
                strict=True,
            )
        )
        assert actual[host] == [expected[page] for page in pages]


def test_article_detection_ignores_duplicate_pages_of_a_sharded_host(spark):
    articles = [generate_text(100 + n, 40) for n in range(10)]
    aside = generate_text(1, 100)
    pages = [f'<div class="b">{article}</div>' for article in articles]
    pages += [f'<div class="b"><a>Timetable</a></div><div class="c">{aside}</div>'] * 20
    actual = extract_sharded_texts(spark, {"site": pages}, shard_bytes=100)
    assert actual["site"] == articles + [f"Timetable\n{aside}"] * 20


def test_removes_only_site_wide_boilerplate_inside_articles():
    notice = generate_text(1, 12)
    quotation = generate_text(2, 30)
    articles = [
        generate_text(10 + n, 40) + f"\n{quotation}" * (n < 4) for n in range(10)
    ]
    pages = [
        f"<article><p>{article.replace('\n', '<p>')}<p>{notice}</article>"
        for article in articles
    ]
    assert extract_main_texts(*pages) == articles


def test_keeps_article_repeated_on_every_page():
    article = generate_text(0, 80)
    assert (
        extract_main_texts(
            *(f"<div>visit {n}</div><article>{article}</article>" for n in range(12))
        )
        == [article] * 12
    )


def test_removes_non_repeating_boilerplate_using_markup():
    page = """<html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script><body class="has-sidebar">
    <form><header><h1>Site</h1></header><nav><ul><li><a>Home<li><a>More</ul></nav><div id="cookie-bar">Accept</div>
    <div class="with-sidebar"><main><article><header><h1>Caf&eacute; &amp;  bar&#33;</h1></header>
    <p><b>One
      two<br>th<i>re</i>e<script>no</script> four<span class="ad">Buy</span><!-- note --><p>1 &lt; 2
    <div class="share-box">Share</div><p hidden>Secret<ul><li>a<li>b</ul><form>Search <button>Go</button></form>
    <section id="comments"><article>First!</article></section></article><div>Teaser</div></main>
    <aside><article><h1>Other</h1></article></aside></div><footer>Legal</footer></form>"""
    assert extract_main_texts(page) == ["Café & bar!\nOne two\nthree four\n1 < 2\na\nb"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > <p </p> <![ <!-- <li> <nav> <main> <h1> </ & &# x = " <script> <svg/>'.split()
        )
    )
)
def test_malformed_markup_never_raises(parts):
    assert len(extract_main_texts("".join(parts), " ".join(parts))) == 2


def test_extraction_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    page = "<p>same page</p>"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", "plain"),
        (3, "http://a/", page),
        (3, "http://a/", page),
    ]
    rows += [
        (4, "http://b/", "<div>" * 3000 + long_text),
        (5, "http://b/", "<p>" + "again " * 20_000),
    ]
    actual = extract_main_text(table(spark, rows, SCHEMAS["pages"])).collect()
    expected = [
        "",
        "",
        "plain",
        "same page",
        "same page",
        long_text,
        " ".join(["again"] * 20_000),
    ]
    assert sorted(row.text for row in actual) == sorted(expected)


def test_page_texts_extracts_complete_articles(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    actual = page_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in actual} == {
        row["page_id"]: extract_article(row["html"])
        for row in read_stored_rows(medium_dir, "pages")
    }
    assert all(row.n_chars == len(row.text) for row in actual)
