import random

import pytest

from fechadia.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpus import frame, uses_python_udf, with_clashing_columns, words

LABELLED_URL_SCHEMA = "url string, blocked boolean"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def judged(spark, urls, model, rules=()):
    pages_df = with_clashing_columns(
        frame(spark, enumerate(urls), "page_id long, url string")
    )
    classified_df = classify_urls(pages_df.repartition(2), model, rules)
    assert not uses_python_udf(classified_df)
    return sorted(classified_df.collect())


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "ftp://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.net/a\nb/http://example.com/de/": (
            "É.net",
            "/a\nb/http://example.com/de/",
            None,
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, cases, UrlModel(-1.0, [0.0]), URL_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )


def test_falls_back_to_model_only_when_no_rule_matches(spark):
    urls = [
        "http://a.org/",
        "http://a.net/",
        "http://a.net/",
        "http://a.net/" + "long/" * 50_000,
    ]
    rows = judged(spark, urls, UrlModel(1.0, [0.0]), URL_RULES)
    assert [row.verdict for row in rows] == ["allow", "block", "block", "block"]


def test_held_out_accuracy_with_host_and_path_features(spark):
    # Synthetic URLs: "spam" in the host or "warez" in the path is blocked, but not vice versa.
    rng, examples = random.Random(0), []
    for site, page in zip(words(900, 1), words(900, 2)):
        host_keyword, path_keyword = rng.choices(["", "", "spam", "warez"], k=2)
        url = f"https://{site}{host_keyword}.example/{path_keyword}{page}/{rng.randrange(999)}"
        examples.append((url, host_keyword == "spam" or path_keyword == "warez"))
    model = fit_url_model(
        frame(spark, [*examples[:600], (None, True), ("x", None)], LABELLED_URL_SCHEMA)
    )
    rows = judged(spark, [url for url, _ in examples[600:]], model)
    correct = [
        (row.verdict == "block") == blocked
        for row, (_, blocked) in zip(rows, examples[600:])
    ]
    assert sum(correct) >= 0.97 * len(correct)


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_empty_or_single_class_labels_give_constant_verdict(spark, labels, verdict):
    model = fit_url_model(
        frame(
            spark, [("http://a.net/", label) for label in labels], LABELLED_URL_SCHEMA
        )
    )
    assert judged(spark, ["http://b.net/"], model)[0].verdict == verdict
    assert judged(spark, [], model) == []
