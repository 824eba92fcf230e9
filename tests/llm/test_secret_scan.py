"""The combined automaton against each rule's own expression on random texts."""

import random
import re

from legwise.llm import secret_scan as s

from .tables import documents, odd_documents

# Made-up credentials in the usual formats.
KEY = "AKIA" + "Z9Q8" * 4
TEXTS = ["token=passwd:longsecret123", "API_KEY = 'abc/def+12=' and PassWD:\"12345678\"", f"x{KEY}y {'0af3' * 9}",
         "secret=short password==longer.value", "ſecret=12345678", "https://me:pw1@host é " + "deadbeef" * 4]


def test_automaton_finds_the_rules_that_match():
    automaton = s.RuleAutomaton([r.pattern for r in s.RULES])
    rng = random.Random(3)
    parts = ["token", "Secret", "api_key", "apikey", "=", ":", " ", "'", "a1b2", "f" * 31, "f", "AKIA", "XY", "é",
             "-----BEGIN ", "RSA ", "PRIVATE KEY", "-----", "eyJ", "ab.", "ghp_", "://", "u:p", "@", "passwd"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        want = sum(1 << i for i, r in enumerate(s.RULES) if re.search(r.pattern, text, re.ASCII))
        assert automaton.rules_in(text.encode()) == want, text


def test_minimised_automaton_is_no_larger_than_needed():
    assert len(s.RuleAutomaton(["ab", "cb"]).moves) == 5  # start, after a, after c, and one end for each rule
    assert len(s.RuleAutomaton(["(a|b)c"]).moves) == 3


def test_findings(spark):
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings]
             for r in s.find_secrets(documents(spark, TEXTS)).collect()}
    assert found[0] == []  # the failing match takes "passwd" with it
    assert found[1] == [("assign", 0, 22), ("assign", 28, 44)]
    assert found[2] == [("access", 1, 22 - 1), ("hex", 23, 59)]
    assert found[3] == [("assign", 13, 35)]
    assert found[4] == []
    assert found[5] == [("url_login", 5, 15), ("hex", 22, 54)]


def test_odd_rows(spark):
    assert all(r.findings == [] for r in s.find_secrets(odd_documents(spark)).collect())
    assert s.find_secrets(odd_documents(spark).limit(0)).count() == 0
