"""Test the URL filter against a Python reference and on unseen hosts. All hosts are synthetic."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean as mean

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries, segmentation, url_filter
from rollbook.llm.url_filter import UrlRule
from tests.llm.corpus import (
    ascii_lower,
    generate_text,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support import assert_same_rows

SPAM_WORDS = ("lucky", "bonus", "spin", "win", "cash")
BENIGN_WORDS = ("garden", "library", "news", "school", "river")
PAGE = f"<p class='x'>{' '.join(SPAM_WORDS + BENIGN_WORDS * 2)} example org</p>"


def reference_rule_match(url):
    _, _, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
    host = ascii_lower(host)
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def reference_scores(pages, labelled=None):
    """Score each page with multinomial naive Bayes trained on the hosts in the other folds."""
    vocabulary = Counter(url_filter.BLOCK_WORDS)
    for _, url, html in pages:
        text = re.sub("<[^<>]*>", " ", html or "").replace(
            reference_rule_match(url)[0], " "
        )
        vocabulary.update(regex.findall(r"\p{L}+", text.lower()))
    n_words = vocabulary.total()

    def segment(name):
        candidates = {
            name[a:b] for a, b in combinations(range(len(name) + 1), 2)
        } & vocabulary.keys()
        return segmentation.find_best_segmentation(
            name, {word: vocabulary[word] for word in candidates}, n_words
        )

    addresses = [reference_rule_match(url)[:2] for _, url, _ in pages]
    examples = {
        (reference_rule_match(url)[:2], blocked)
        for url, blocked in labelled or ()
        if blocked is not None
    }
    tokens = {
        address: Counter(
            (field, word)
            for field, text in zip(("host", "path"), address)
            for name in regex.findall(r"\p{L}+", text.lower())
            for word in segment(name)
        )
        for address in {*addresses, *(address for address, _ in examples)}
    }
    blocklist = Counter(("host", word) for word in url_filter.BLOCK_WORDS)
    sites = defaultdict(list)
    for address, blocked in examples or (
        (key, bool(url_tokens & blocklist)) for key, url_tokens in tokens.items()
    ):
        sites[address[0], blocked].append(address)
    n_features = len(
        set(blocklist).union(
            *(tokens[key] for site_urls in sites.values() for key in site_urls)
        )
    )

    log_odds = {}
    for fold in range(5):
        counts = {True: Counter(blocklist), False: Counter()}
        for (host, blocked), site_urls in sites.items():
            words = sum((tokens[address] for address in site_urls), Counter())
            if zlib.crc32(host.encode()) % 5 != fold:
                counts[blocked].update(
                    {token: 8 * n / words.total() for token, n in words.items()}
                )
        n_blocked = counts[True].total()
        n_allowed = counts[False].total() + 0.01 * n_features
        for address in (
            key for key in tokens if zlib.crc32(key[0].encode()) % 5 == fold
        ):
            field_log_odds, n_known = Counter(), Counter()
            for token, n in tokens[address].items():
                p_allowed = (counts[False][token] + 0.01) / n_allowed
                p_blocked = 0.8 * p_allowed + 0.2 * counts[True][token] / n_blocked
                if token in counts[True] or token in counts[False]:
                    field_log_odds[token[0]] += n * math.log(p_blocked / p_allowed)
                    n_known[token[0]] += n
            if field_log_odds["path"] < 0 and n_known["path"] > 8:
                field_log_odds["path"] *= 8 / n_known["path"]
            log_odds[address] = field_log_odds.total()

    def f1(threshold):
        block_rates = {
            key: mean(log_odds[site_url] > threshold for site_url in sites[key])
            for key in sites
        }
        true_positives = sum(
            rate for (_, blocked), rate in block_rates.items() if blocked
        )
        return round(
            2
            * true_positives
            / (sum(block_rates.values()) + sum(blocked for _, blocked in sites)),
            9,
        )

    f1_scores = {step / 4: f1(step / 4) for step in range(400)}
    best_thresholds = [
        threshold
        for threshold, score in f1_scores.items()
        if score == max(f1_scores.values())
    ]
    return [
        1 / (1 + math.exp(best_thresholds[len(best_thresholds) // 2] - log_odds[key]))
        for key in addresses
    ]


def test_query_matches_reference_scores_and_blocks_blocklisted_hosts(
    spark, data_root, tmp_path
):
    hosts = [
        "www.porn.example.org",
        "freeporn.example.net",
        "casino.casino.example.org",
    ]
    pages = read_stored_rows(data_root / "sf0.1", "pages")
    benign_paths = "".join(reference_rule_match(url)[1] for _, url, _ in pages[:50])
    urls = [
        f"http://{host}{path}" for host in hosts for path in ("/a/a/b", benign_paths)
    ]
    pages = sorted(pages + [(-n, url, "free") for n, url in enumerate(urls, start=1)])
    rows = sorted(
        queries.url_verdicts(spark, write_tables(tmp_path, pages=pages)).collect()
    )
    assert [row.block_score for row in rows] == pytest.approx(reference_scores(pages))
    assert [row.verdict for row in rows[:6]] == ["block"] * 6


def test_detects_minority_class_on_unseen_hosts(spark):
    rng = random.Random(5)
    vocabulary = [
        word for word in dict.fromkeys(generate_text(5, 400)) if len(word) > 3
    ]
    spam_words = [*SPAM_WORDS, *vocabulary[-15:]]
    spam_word_counts = {}

    def make_example(is_spam):
        spam_rate = 0.7 if is_spam else 0.02
        words = [
            rng.choice(spam_words if rng.random() < spam_rate else vocabulary[:-15])
            for _ in range(5)
        ]
        url = f"http://{''.join(words[:3])}.org/{words[3]}/{words[4]}"
        spam_word_counts[url] = sum(word in spam_words for word in words)
        return url, is_spam

    train, holdout = (
        [make_example(i % 25 == 0) for i in range(size)] for size in (2_000, 1_500)
    )
    # One benign host accounts for most of the labelled URLs, each containing a spam word.
    train += [(f"http://big.org/cash/{i}", False) for i in range(5_000)]
    html = " ".join(vocabulary + spam_words)
    pages = table(
        spark, "pages", [(n, url, html) for n, (url, _) in enumerate(holdout)]
    )
    examples = spark.createDataFrame(train, "url string, blocked boolean")
    blocked_rows = (
        url_filter.classify_urls(pages, examples=examples)
        .filter("verdict = 'block'")
        .collect()
    )

    def f1(blocked_ids):
        return (
            2
            * sum(holdout[page_id][1] for page_id in blocked_ids)
            / (len(blocked_ids) + 60)
        )

    # The classes overlap, so the baseline is an oracle rule that uses the true spam words.
    baseline_ids = [
        n for n, (url, _) in enumerate(holdout) if spam_word_counts[url] >= 2
    ]
    assert f1([row.page_id for row in blocked_rows]) >= f1(baseline_ids) > 0.85


def test_applies_longest_matching_rule_and_falls_back_to_model(
    spark, typical_dir, tmp_path
):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://COM",
        "http://com/",
        "http://telecom/",
    ]
    urls += [
        "http://a.www.Example.com/en/x",
        "http://wwww.example.com/en/",
        "http://x.net/ES/",
    ]
    urls += [
        "http://É.net/fr/?a/b#c",
        "http://x.net:80/es/",
        "http://x.net?q=/es/",
        "a://b://c/",
    ]
    urls += ["http://x.net/es/\n", "http://" + "ab" * 3_000 + ".org/" + "a/" * 20_000]
    pages = [
        *read_stored_rows(typical_dir, "pages"),
        *((None, url, None) for url in urls * 2),
    ]
    rows = queries.url_verdicts(spark, write_tables(tmp_path, pages=pages)).collect()
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in rows],
        [(page_id, *reference_rule_match(url)) for page_id, url, _ in pages],
    )
    for row in rows:
        if row.rule is None and row.page_id is not None:
            matched_block_words = set(re.findall("[a-z]+", row.host)) & set(
                url_filter.BLOCK_WORDS
            )
            assert row.verdict == ("block" if matched_block_words else "allow")


def test_scores_match_reference_naive_bayes_on_unseen_hosts(cluster, nothing_is_small):
    sites = [
        (pair, words is SPAM_WORDS)
        for words in (SPAM_WORDS, BENIGN_WORDS)
        for pair in combinations(words, 2)
    ]
    train = sites[1:]
    holdout = [(pair[::-1], is_spam) for pair, is_spam in sites]

    def make_url(pair):
        return f"http://{''.join(pair)}.org/{pair[0]}/7/{pair[0]}"

    rows = [
        (page_id, make_url(pair), PAGE) for page_id, (pair, _) in enumerate(holdout)
    ]
    pages = table(cluster, "pages", rows)
    labelled = [(make_url(pair), is_spam) for pair, is_spam in train * 2] + [
        ("http://x.org", None)
    ]
    examples = cluster.createDataFrame(labelled, "url string, blocked boolean")
    predictions = (
        url_filter.classify_urls(pages, examples=examples).orderBy("page_id").collect()
    )
    assert [row.verdict == "block" for row in predictions] == [
        is_spam for _, is_spam in holdout
    ]
    assert [row.block_score for row in predictions] == pytest.approx(
        reference_scores(rows, labelled)
    )


def test_learns_words_cooccurring_with_block_words_and_ignores_substrings(spark):
    hosts = [f"{a}casino{b}" for a, b in combinations(SPAM_WORDS, 2)]
    hosts += [a + b for a, b in combinations(BENIGN_WORDS, 2)] + [
        "luckybonusspin",
        "essexnews",
        "tied",
    ]
    rows = [
        (n, f"http://{host}.org/", f"{PAGE} Essex {host}.org")
        for n, host in enumerate(hosts)
    ]
    rules = [UrlRule("allow", "tied.org", "/"), UrlRule("block", "tied.org", "/")]
    blocked_df = url_filter.classify_urls(table(spark, "pages", rows), rules).filter(
        "verdict = 'block'"
    )
    expected_hosts = [*hosts[:10], "luckybonusspin", "tied"]
    assert_same_rows(
        blocked_df.select("host"), [(f"{host}.org",) for host in expected_hosts]
    )


def test_long_hosts_and_paths_are_classified_without_truncation(
    cluster, nothing_is_small
):
    urls = [
        f"http://{'gardenriver' * 20_000}casino.org/",
        f"http://news.org/{'school/library/' * 40_000}",
    ]
    pages = table(
        cluster, "pages", [(page_id, url, PAGE) for page_id, url in enumerate(urls)]
    )
    predictions = url_filter.classify_urls(pages).select("page_id", "verdict")
    assert_same_rows(predictions, [(0, "block"), (1, "allow")])


def test_segmentation_matches_full_vocabulary_reference(spark):
    counts = {"a": 3, "ab": 5, "𝒳é": 4, "b" * segmentation.PREFIX_LENGTH: 2}
    counts |= {"c" * 33: 1, "c" * 40 + "d": 2, "c" * 40 + "e": 9}
    names = ["aab", "zzz", "a𝒳é𝒳éab", "b" * 70, "aab", "c" * 66, "ab" + "c" * 40 + "da"]
    segmented = segmentation.segment_names(
        spark.createDataFrame([(name,) for name in names], "name string"),
        spark.createDataFrame(list(counts.items()), "word string, count bigint"),
    )
    total = sum(counts.values())
    expected = [
        (name, segmentation.find_best_segmentation(name, counts, total))
        for name in set(names)
    ]
    assert sorted(map(tuple, segmented.collect())) == sorted(expected)


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=9),
    st.dictionaries(st.text("abc", min_size=1, max_size=4), st.integers(1, 50)),
)
def test_viterbi_finds_most_probable_segmentation(name, counts):
    def probability(words):
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 1_001 for word in words)

    cut_sets = (
        cuts
        for size in range(len(name))
        for cuts in combinations(range(1, len(name)), size)
    )
    splits = (
        [name[a:b] for a, b in pairwise((0, *cuts, len(name)))] for cuts in cut_sets
    )
    words = segmentation.find_best_segmentation(name, counts, 1_000)
    assert "".join(words) == name
    assert probability(words) == pytest.approx(
        max(map(probability, splits)), abs=0, rel=1e-9
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.url_verdicts(spark, write_tables(tmp_path, pages=[])).isEmpty()
