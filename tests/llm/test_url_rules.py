"""Looking up rules by their rarest token gives the same verdicts as evaluating every rule. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import pytest
from pyspark.sql.functions import lit

from hitcurve.llm import url_rules
from hitcurve.llm.url_rules import apply_url_rules, create_rule_table
from tests.llm.corpus import executed_plan, make_df

EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/#a?b",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://É.example.org/es/\n?next=http://a.com/de/",
    "http://a.net/example.org/es/",
    "http://example.org/es/" + "long/" * 20_000,
)


def brute_force(url, rules):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), action, domain + prefix)
        for action, domain, prefix in rules
        if (fnmatchcase(host, domain) or fnmatchcase(host, f"*.{domain}"))
        and fnmatchcase(path, f"{prefix}*")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_verdicts_match_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(8)
    labels = ["a", "ab", "b", "a-b", "org", "example"]
    path_parts = ["/", "/en", "/1", "12", ".", "(", "+", "\\E", "é"]

    def random_host_and_path(wildcards):
        host = ".".join(rng.choices(labels + wildcards, k=rng.randint(1, 3)))
        return host, rng.choice(["", "/"]) and "/" + "".join(
            rng.choices(path_parts + wildcards, k=rng.randrange(4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(["a*"]))
        for _ in range(80)
    ]
    rules += [
        ("block", "example.org", "/es/"),
        ("allow", "example.org", "/es/"),
        ("block", "*", "/*+"),
        rules[0],
    ]
    urls = [
        *EDGE_CASE_URLS,
        *("https://" + "".join(random_host_and_path([])) for _ in range(1500)),
    ]
    pages = make_df(spark, enumerate(urls), "page_id bigint, url string")
    verdicts_df = apply_url_rules(
        pages, create_rule_table(spark, rules), max_broadcast_bytes=max_broadcast_bytes
    )
    assert sorted(verdicts_df.collect()) == [
        (page_id, url, *brute_force(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(verdicts_df)
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules = create_rule_table(
        spark,
        [
            ("block", "example.org", "/en/1"),
            ("block", "ad*.org", ""),
            ("block", "*", "/x"),
        ],
    )
    tokens_df = make_df(
        spark,
        [(token,) for token in [""] * 4 + ["org"] * 3 + ["en"] * 2 + ["example"]],
        "token string",
    )
    index = url_rules.index_rules(url_rules._compile_rules(rules), tokens_df)
    assert dict(index.select("rule", "token").collect()) == {
        "example.org/en/1": "example",
        "ad*.org": "org",
        "*/x": "",
    }


def test_handles_malformed_rules_duplicate_pages_and_column_name_conflicts(spark):
    rows = [(None, "http://a.org/x"), (1, "http://b.net/"), (1, "http://b.net/")]
    pages = make_df(spark, rows, "page_id bigint, url string").withColumns(
        {"host": lit(1), "token": lit(2)}
    )
    rules = create_rule_table(
        spark,
        [
            ("allow", "ORG", None),
            ("allow", None, "/"),
            (None, "net", "/"),
            ("skip", "net", "/"),
        ],
    )
    verdicts_df = apply_url_rules(pages, rules, default="block").select(
        "page_id", "rule", "verdict"
    )
    assert verdicts_df.orderBy("page_id").collect() == [
        (None, "org", "allow"),
        (1, None, "block"),
    ]
    assert {
        row.verdict for row in apply_url_rules(pages, rules.limit(0)).collect()
    } == {"allow"}
