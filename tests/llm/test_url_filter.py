import random

import pytest

from portillon.llm.web.url_filter import UrlFilter
from portillon.sources.scratch import create_scratch_folder
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.helpers import table

RULES = "host string, path string, verdict string"
URLS = "page_id bigint, url string"


@pytest.mark.parametrize(("digest_bits", "in_place"), [(64, True), (3, False)])
def test_verdicts_match_brute_force_despite_hash_collisions(
    spark, digest_bits, in_place
):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices("xy/", k=3)][: rng.randrange(5)])

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(120)
    }
    urls = [
        (f"{'www.' * (n % 9)}{host}", path)
        for n, (host, path) in enumerate(generate_host_and_path() for _ in range(600))
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )

    index_dir = create_scratch_folder(spark)
    rules_df = table(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES
    )
    assert (
        len(
            UrlFilter.build(
                rules_df, index_dir, shard_rules=40, digest_bits=digest_bits
            ).files
        )
        == 3
    )
    pages_df = table(
        spark,
        [(n, f"https://{host}{path}?x/y") for n, (host, path) in enumerate(urls)],
        URLS,
    )
    verdicts_df = UrlFilter.load(spark, index_dir, in_place=in_place).judge(pages_df)
    assert_same_rows(verdicts_df.collect(), expected)
    assert "Exchange" not in get_executed_plan(verdicts_df)


def test_handles_edge_case_rules_and_urls(spark, tmp_path):
    rules = [
        ("A.Example", None, "allow"),
        ("a.example", "", "block"),
        ("a.example", "ok", "allow"),
    ]
    url_filter = UrlFilter.build(
        table(spark, [*rules, (None, "/", "allow"), ("b", "/", None)], RULES),
        str(tmp_path),
    )
    long_url = "http://" + "x." * 50_000 + "a.example/ok" + "/y" * 50_000
    urls = [
        (1, "HTTP://A.EXAMPLE"),
        (1, "HTTP://A.EXAMPLE"),
        (2, long_url),
        (None, None),
        (3, "http://b/"),
    ]
    verdicts_df = url_filter.judge(table(spark, urls, URLS), default="block").select(
        "page_id", "rule", "verdict"
    )
    expected_matches = [(1, "a.example", "block")] * 2 + [(2, "a.example/ok", "allow")]
    assert_same_rows(
        verdicts_df.collect(),
        [*expected_matches, (None, None, "block"), (3, None, "block")],
    )


def test_empty_rule_set_allows_all_urls(spark, tmp_path):
    url_filter = UrlFilter.build(table(spark, [], RULES), str(tmp_path))
    assert url_filter.judge(table(spark, [(1, "http://a/b")], URLS)).collect() == [
        (1, "a", "/b", None, "allow")
    ]
