from collections import Counter
from random import Random

import pytest

from hoopmart.equivalent_sql import equivalent_sql
from hoopmart.llm.queries import URL_RULES, url_verdicts
from hoopmart.llm.url_filter import apply_url_rules, create_rules_df
from hoopmart.model import Table
from tests.comparing import assert_same_rows, run_sql, collect_tuples
from tests.llm.corpus import frame

PAGES = Table("pages", {"page_id": "bigint", "url": "string"})
RULES = Table("rules", {"verdict": "string", "host": "string", "path": "string"})

# All URLs are synthetic.
CASES = {
    "https://WWW.Example.COM/en/a?x=1": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/#top": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "x://net/fr/http://a.com/": ("net", "/fr/http://a.com/", "net/fr/", "block"),
    "http://internet/es/": ("internet", "/es/", None, "allow"),
    "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
    "://a\n.net/es/"
    + "a/" * 20_000: ("a\n.net", "/es/" + "a/" * 20_000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_example_urls_match_expected_verdicts(spark):
    rows = [*enumerate(CASES), *enumerate(CASES), *((None, url) for url in CASES)]
    verdicts_df = apply_url_rules(
        frame(spark, PAGES, rows), create_rules_df(spark, URL_RULES)
    )
    assert Counter(collect_tuples(verdicts_df)) == Counter(
        (page_id, *CASES[url]) for page_id, url in rows
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_matches_brute_force_with_many_rules_and_prefix_collisions(spark, prefix_bytes):
    rng = Random(0)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 5))
        for _ in range(120)
    ]
    urls = [generate_host_and_path(5, 8) for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                *((best[1] + best[2], best[0]) if best else (None, "block")),
            )
        )

    pages_df = frame(
        spark, PAGES, enumerate(f"http://{host}{path}" for host, path in urls)
    )
    rules_df = frame(
        spark,
        RULES,
        [*rules, (None, "a", "/"), ("allow", None, "/"), ("allow", "", "")],
    )
    assert (
        sorted(
            collect_tuples(apply_url_rules(pages_df, rules_df, "block", prefix_bytes))
        )
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            frame(spark, PAGES, []), create_rules_df(spark, URL_RULES)
        ).count()
        == 0
    )
    verdicts_df = apply_url_rules(
        frame(spark, PAGES, [(1, "http://a.com/")]), create_rules_df(spark, [])
    )
    assert collect_tuples(verdicts_df) == [(1, "a.com", "/", None, "allow")]


def test_job_matches_equivalent_sql(spark, delivered):
    assert_same_rows(
        url_verdicts(spark, delivered), run_sql(equivalent_sql(url_verdicts), delivered)
    )
