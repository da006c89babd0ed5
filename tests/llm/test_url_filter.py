import random
import re

import pytest
from pyspark.sql.functions import lit

from propensity.errors import InvalidInputError
from propensity.llm.jobs import URL_RULES
from propensity.llm.url_filter import UrlRule, apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpora import table

RULES = [UrlRule.parse(rule) for rule in URL_RULES]
VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def test_parses_and_classifies_edge_case_urls(spark):
    # All URLs are synthetic test data.
    long_host = "a." * 2000 + "net"
    long_path = "/fr/" + "x" * 10**6
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        ("http://NET/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?to=/x", "a.net", "", None, "allow"),
        ("http://a.internet/x", "a.internet", "/x", None, "allow"),
        ("http://a.com/b.net/x", "a.com", "/b.net/x", None, "allow"),
        (
            "http://É.Example.net/en/1#x?y",
            "É.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "://example.com/de/\n?u=http://org/",
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        (f"ftp://{long_host}/", long_host, "/", "net/", "block"),
        (f"ftp://org{long_path}", "org", long_path, "org/fr/", "allow"),
    ] * 2
    pages = table(spark, [row[:1] for row in expected], "url string").withColumn(
        "host", lit(1)
    )
    result = apply_url_rules(pages, RULES)
    assert result.columns == [*pages.columns, "path", "rule", "verdict"]
    assert_same_rows(result.select(*VERDICT_COLUMNS), expected)


@pytest.mark.parametrize("positions", [1 << 14, 200])
def test_wildcard_rules_match_regex_reference(spark, positions):
    rng = random.Random(1)

    def generate_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    def glob_to_regex(glob: str) -> str:
        return re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".")

    rules = [
        UrlRule(
            rng.choice(["allow", "block"]),
            generate_string("abé.*?", 5) + "b",
            "/" + generate_string("aé/*?", 5),
        )
        for _ in range(300)
    ]
    rules.sort(key=lambda rule: (-len(rule.name), rule.verdict == "allow", rule.name))
    compiled_rules = [
        (
            re.compile(rf"(.*\.)?{glob_to_regex(rule.host)}"),
            re.compile(glob_to_regex(rule.path)),
            rule,
        )
        for rule in rules
    ]
    expected = []
    for host, path in (
        (generate_string("abbé.", 7), "/" + generate_string("aé/", 7))
        for _ in range(1500)
    ):
        matches = (
            r
            for host_re, path_re, r in compiled_rules
            if host_re.fullmatch(host) and path_re.match(path)
        )
        outcome = next(((rule.name, rule.verdict) for rule in matches), (None, "block"))
        expected.append((f"x://{host}{path}", host, path, *outcome))
    assert len({row[3] for row in expected}) > 30
    pages = table(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(
        apply_url_rules(pages, rules[::-1], "block", positions).select(
            *VERDICT_COLUMNS
        ),
        expected,
    )


def test_large_rule_set_matches_reference(spark):
    rng = random.Random(2)

    def generate_host() -> str:
        return (
            rng.choice(["", "www.", "a.www."]) + f"site{rng.randrange(60_000)}.example"
        )

    paths = ["", "/", "/en/", "/en/news"]
    verdicts = {("example", "/en/news"): "block"}
    while len(verdicts) < 100_000:
        verdicts[generate_host(), rng.choice(paths)] = rng.choice(["allow", "block"])
    expected = []
    for host, path in ((generate_host(), rng.choice(paths)) for _ in range(2000)):
        host_suffixes = [host.split(".", n)[-1] for n in range(4)]
        matches = [
            (h, p)
            for h in host_suffixes
            for p in paths
            if path.startswith(p) and (h, p) in verdicts
        ]
        ranked = [
            (-len(h + p), verdicts[h, p] == "allow", h + p, verdicts[h, p])
            for h, p in matches
        ]
        outcome = min(ranked)[2:] if ranked else (None, "allow")
        expected.append((f"x://{host}{path}", host, path, *outcome))
    rules = [
        UrlRule(verdict, *host_and_path) for host_and_path, verdict in verdicts.items()
    ]
    pages = table(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(apply_url_rules(pages, rules).select(*VERDICT_COLUMNS), expected)


def test_handles_host_only_rule_empty_rules_and_empty_input(spark):
    pages = table(spark, [("x://A.net",), ("x://a.network",)], "url string")
    assert_same_rows(
        apply_url_rules(pages, [UrlRule.parse("block NET")]).select("host", "verdict"),
        [("a.net", "block"), ("a.network", "allow")],
    )
    assert_same_rows(
        apply_url_rules(pages, []).select("rule", "verdict"), [(None, "allow")] * 2
    )
    assert apply_url_rules(table(spark, [], "url string"), RULES).collect() == []


@pytest.mark.parametrize("line", ["deny net/", "block", "block /path"])
def test_rejects_malformed_rules(line):
    with pytest.raises(InvalidInputError):
        UrlRule.parse(line)
