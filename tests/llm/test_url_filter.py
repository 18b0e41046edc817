import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgemart.llm.url_filter import ALLOW, BLOCK, Rule, ShiftAndAutomaton, judge_urls
from tests.support import assert_rows, make_df

GLOB_TOKEN_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "é": "é",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**b": ".*b",
    "[a-b]": "[ab]",
    "[!a]": "[^a/]",
    "\\*": "[*]",
}
GLOB_SUFFIX_TO_REGEX = {"": "", "*": "[^/]*", "**": ".*"}

glob_strategy = st.tuples(
    st.lists(st.sampled_from(list(GLOB_TOKEN_TO_REGEX)), max_size=6),
    st.sampled_from(list(GLOB_SUFFIX_TO_REGEX)),
)


@settings(max_examples=300)
@given(
    st.lists(glob_strategy, max_size=40),
    st.lists(st.text("ab/é*ü", max_size=7), min_size=1, max_size=20),
)
def test_automaton_first_match_agrees_with_regex(globs, texts):
    patterns = [
        "".join(map(GLOB_TOKEN_TO_REGEX.get, tokens)) + GLOB_SUFFIX_TO_REGEX[suffix]
        for tokens, suffix in globs
    ]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text)), -1
        )
        for text in texts
    ]
    automaton = ShiftAndAutomaton(
        ["".join(tokens) + suffix for tokens, suffix in globs]
    )
    assert automaton.first_matches(pa.array(texts)).tolist() == expected


def test_automaton_state_bits_carry_across_machine_words():
    hosts = [f"{'x' * (i % 150)}{i}.example" for i in range(600)]
    automaton = ShiftAndAutomaton([f"*.{host}/**" for host in hosts])
    assert automaton.first_matches(
        pa.array([f"www.{host}/a" for host in hosts])
    ).tolist() == list(range(600))


def test_site_rules_match_subdomains_and_path_prefixes_and_longest_rule_wins():
    rules = [
        Rule.site(ALLOW, "org", "/"),
        Rule.site(BLOCK, "example.org", "/en/1"),
        Rule.glob(BLOCK, "*casino*/**"),
    ]
    long_path = "/" + "a" * 2_000_000
    expected = [
        (
            "HTTP://WWW.Example.ORG/en/12?a=/b#c",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
        (
            "http://x.net/a.example.org/en/1",
            "x.net",
            "/a.example.org/en/1",
            None,
            "allow",
        ),
        ("http://example.org?x=://a.org/", "example.org", "", None, "allow"),
        ("http://example.org:80/en/1", "example.org:80", "/en/1", None, "allow"),
        ("http://ÉCasino.org/", "Écasino.org", "/", "*casino*/**", "block"),
        (f"://org{long_path}", "org", long_path, "org/", "allow"),
        ("example.org/en/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_df("url string, verdict int", [(row[0], 1) for row in expected])
    assert_rows(judge_urls(pages_df, rules), "url host path rule verdict", expected)


def test_block_rule_wins_length_ties_and_default_applies_without_rules():
    pages_df = make_df("url string", [("a://b.c",), ("a://b.cd",)])
    tied_rules = [Rule.glob(ALLOW, "b.?"), Rule.site(BLOCK, "b.c")]
    assert_rows(
        judge_urls(pages_df, tied_rules),
        "rule verdict",
        [("b.c", "block"), (None, "allow")],
    )
    assert_rows(
        judge_urls(pages_df, [], default=BLOCK), "rule verdict", [(None, "block")] * 2
    )


def test_rejects_unknown_verdicts():
    with pytest.raises(ValueError, match="must allow or block"):
        Rule.glob("maybe", "*")
