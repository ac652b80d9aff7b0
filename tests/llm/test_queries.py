import math

import pytest

from portillon.llm import queries, queries_sql
from portillon.session import run_concurrently
from tests.llm.helpers import assert_matches_corpus_sql, generate_text, write_corpus

QUERIES_WITH_SQL = [
    queries.archive_round_trip,
    queries.near_duplicates,
    queries.line_dedup,
    queries.exact_neighbours,
    queries.url_verdicts,
]
QUERIES_WITHOUT_SQL = [
    queries.packed_pieces,
    queries.page_texts,
    queries.source_mix,
    queries.approximate_neighbours,
    queries.quality_scores,
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    notice = "All Rights Reserved By Nobody"
    story = generate_text(1, 200)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a\u00a0b c d",
        "a b c d",
        story,
        story.upper(),
        story + " end",
    ]
    texts += [
        f"{notice}\n\n{notice}",
        f" {notice.lower()}\r\nrest\n",
        f"x\n{notice}\v",
        generate_text(2, 60_000),
    ]
    page = f"<p>{story}</p>" + "é" * 500
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "x" * 1000,
        "x" * 1000,
        page,
        page,
        page,
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ]
    urls = [
        None,
        "",
        "net/",
        "http://A.NET",
        "http://a.net/",
        "x://Example.Net/en/?u=http://org/fr/",
        "http://cnet/",
    ]
    urls += [
        "http://example.com/de#/",
        "http://org/fr/\r\nA: b",
        "http://w.example.com:80/de/",
    ]
    vectors = [
        [0.5, -0.25],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [0.0, 0.0],
    ]
    vectors += [[0.5, -0.25], [-3.0, 99.0]]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=[
            (2**40 - 7 * n, text, None, [None, "web"][n % 2], None)
            for n, text in enumerate(texts)
        ],
        pages=[
            (n - 3, url, html)
            for n, (url, html) in enumerate(zip(urls, htmls, strict=True))
        ],
        embeddings=[(20 * n - 20, vector) for n, vector in enumerate(vectors)],
        labels=[(2**40, None, None), (2**40 - 7, 0, 0), (2**40 - 63, 1, 0), (5, 1, 0)],
    )


@pytest.mark.parametrize("folder_name", ["medium_dir", "odd_dir"])
def test_queries_match_their_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)

    def compare(query):
        assert_matches_corpus_sql(
            query(spark, folder), getattr(queries_sql, query.__name__.upper()), folder
        )

    run_concurrently(spark, compare, QUERIES_WITH_SQL)


def test_the_other_queries_take_odd_rows(spark, odd_dir):
    pieces, texts, mixed, neighbours, scores = run_concurrently(
        spark, lambda q: q(spark, odd_dir).collect(), QUERIES_WITHOUT_SQL
    )
    assert len({row.doc_id for row in pieces}) == len(mixed) == len(scores) == 16
    assert (len(texts), len(neighbours)) == (10, 6)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = write_corpus(spark, tmp_path)
    assert (
        run_concurrently(
            spark,
            lambda query: query(spark, folder).collect(),
            QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL,
        )
        == [[]] * 10
    )
