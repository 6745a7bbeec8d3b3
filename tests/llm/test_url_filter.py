"""Tests for URL rule matching and the model fallback for unmatched URLs. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from ordercast.llm import markov
from ordercast.llm.queries import URL_RULES
from ordercast.llm.url_filter import judge_urls
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import create_df, add_conflicting_columns

LONG_PATH = "/fr/" + "x" * 200_000
URL_CASES = {
    "http://Shop.COM/a?b#c": ("shop.com", "/a", "com/"),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/"),
    "http://a.b.example.com/en/x": ("a.b.example.com", "/en/x", "example.com/en/"),
    "http://m.WWW.example.com/en/x": (
        "m.www.example.com",
        "/en/x",
        "www.example.com/en/",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://example.com?/en/": ("example.com", "", None),
    "http://x.net:80/es/": ("x.net:80", "/es/", None),
    "http://É.net/es#/": ("É.net", "/es", None),
    "://net/es/\n?u=http://a.com/": ("net", "/es/\n", "net/es/"),
    f"http://x.net{LONG_PATH}": ("x.net", LONG_PATH, "net/fr/"),
    **dict.fromkeys(["example.com/en/", "", None], ("", "", None)),
}


def run_url_filter(spark, rows, rules=URL_RULES):
    pages = add_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )
    return judge_urls(
        pages, create_df(spark, rules, "host string, path string, verdict string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = list(enumerate(URL_CASES))
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES}
    results = collect_sorted_rows(
        run_url_filter(spark, [*rows, rows[0], (1, None), (None, "http://a.com/")])
    )
    assert [row[1:4] for row in results] == list(URL_CASES.values())
    assert all(
        row[4] == verdicts.get(row[3], row[4]) in ("allow", "block") for row in results
    )


def test_model_generalizes_rules_to_unmatched_urls(spark, no_broadcast):
    rng = random.Random(1)
    words = {
        "allow": [
            "garden",
            "library",
            "recipes",
            "physics",
            "museum",
            "history",
            "news",
        ],
        "block": [
            "jackpot",
            "pillz",
            "freespins",
            "xxbonus",
            "warez",
            "quickcash",
            "news",
        ],
    }

    def make_url(label, domain):
        name, path = (
            "-".join(rng.sample(words[label], n)) for n in (2, rng.randint(1, 4))
        )
        return f"https://{name}.{domain}/{path}/{rng.randrange(999)}"

    labels = [rng.choice(list(words)) for _ in range(900)]
    domains = ["test" if label == "allow" else "invalid" for label in labels[:600]] + [
        "example"
    ] * 300
    rules = [("test", "/", "allow"), ("invalid", None, "block")]
    results = collect_sorted_rows(
        run_url_filter(spark, enumerate(map(make_url, labels, domains)), rules)
    )

    unmatched = list(zip(results[600:], labels[600:], strict=True))
    assert all(row[3] is None for row, _ in unmatched)
    assert sum(row[4] == label for row, label in unmatched) >= 0.97 * len(unmatched)
    assert sum(
        (row[6] - (label == "block")) ** 2 for row, label in unmatched
    ) < 0.03 * len(unmatched)


def test_log_ratios_match_witten_bell_reference(spark):
    rng, order = random.Random(2), 3
    chars_by_label = {False: "aaaabbc/", True: "aaaabbccccc/"}
    examples = [
        ("".join(rng.choices(chars_by_label[label], k=12)), label)
        for label in [False, True] * 20
    ]
    query_texts = ["abca/", "", "zzab", examples[0][0]]

    def get_symbol_contexts(text):
        padded = markov.START * order + text + markov.END
        return [
            (padded[pos], [padded[pos - n : pos] for n in range(order + 1)])
            for pos in range(order, len(padded))
        ]

    counts = defaultdict(Counter)
    for text, is_rejected in examples:
        for symbol, contexts in get_symbol_contexts(text):
            for context in contexts:
                counts[is_rejected, context][symbol] += 1

    def log_likelihood(text, is_rejected):
        for symbol, contexts in get_symbol_contexts(text):
            p = 1 / markov.ALPHABET_SIZE
            for context in contexts:
                next_counts = counts[is_rejected, context]
                if (
                    next_counts
                    and (counts[True, context] + counts[False, context]).total() >= 5
                ):
                    p = (next_counts[symbol] + len(next_counts) * p) / (
                        next_counts.total() + len(next_counts)
                    )
            yield math.log(p) / (len(text) + 1)

    training = create_df(spark, examples, "symbols string, is_rejected boolean")
    models = markov.fit_models(training, order, min_context_count=5)
    queries = create_df(spark, enumerate(query_texts), "symbols_id int, symbols string")
    ratios = [
        ratio
        for _, ratio in collect_sorted_rows(
            markov.compute_log_ratios(queries, models, order)
        )
    ]
    expected = [
        sum(log_likelihood(t, True)) - sum(log_likelihood(t, False))
        for t in query_texts
    ]
    assert ratios == pytest.approx(expected, abs=1e-6)


def test_tied_rules_block_and_single_class_training_gives_null_probability(spark):
    rules = [("A.test", "/", "allow"), ("a.test", "/", "block")]
    rules += [(None, "/", "allow"), ("b", "", None)]
    results = run_url_filter(spark, [(1, "http://a.test/"), (2, "http://b/")], rules)
    assert collect_sorted_rows(
        results.select("page_id", "rule", "verdict", "p_block")
    ) == [
        (1, "a.test/", "block", None),
        (2, None, "allow", None),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert run_url_filter(spark, [(1, "http://a.com/")], []).first().verdict == "allow"
