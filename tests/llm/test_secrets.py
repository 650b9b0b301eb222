"""Secret scans against the plain patterns, and guess costs against every segmentation.

All credentials here are made up for these tests.
"""

import re
from functools import lru_cache
from math import isclose

import pytest

from murmur.llm import secrets

RANKS = {"the": 1, "pass": 2, "word": 3, "password": 40, "summer": 50, "required": 60}
TEXTS = [
    None, "", "No secret here, no token of love.", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end',
    "PASSWORD:abcdefgh api_key='short' apikey=long_enough-1", "token = secret: abcdefghij", "AKIAABCDEFGHIJKL AKIASHORT",
    "é𝄞 passwd=12345678 " + "f" * 31 + " " + "0" * 32, "passphrase => vK9#xQ2!mZ7&pL", "password: required.",
    "ſecret=notasecret1 toKen=kelvinsign1", "secret" + " " * 50000 + "x", "token=" + "ab/" * 20000, "x" * 100000]


def _cheapest(value):
    """The minimum over every way to cut ``value``, tried one by one."""
    options = {}
    for start, end, cost in secrets.segments(value, RANKS, 8):
        options.setdefault(start, []).append((end, cost))

    @lru_cache(None)
    def all_ways(at):
        if at == len(value):
            return (0.0,)
        return tuple(cost + rest for end, cost in options[at] for rest in all_ways(end))

    return min(all_ways(0))


@pytest.mark.parametrize("value", ["P4ss99", "aaaa", "ababab", "qwe12", "1999", "the", "x!Z9é"])
def test_cost_is_the_minimum(value):
    assert isclose(secrets.guess_cost(value, RANKS, 8), _cheapest(value))


def test_guessable_values_cost_less_than_random_ones():
    cost = lambda value: secrets.guess_cost(value, RANKS, 8)
    assert cost("") == 0
    for easy in ("Password1987", "qwertyuiop", "aaaaaaaaaaaa", "1987-11-30", "abcabcabcabc", "p4ssw0rd"):
        assert cost(easy) < 8 < cost("xK9#vQ2!mZ7&"[:len(easy)])


def _base(text):
    text = text or ""
    found = []
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name)
                     for name in ("password", "passwd", "secret", "token", "api_?key"))
    for m in re.finditer(f"({names})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 8:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_scan_finds_the_plain_patterns_and_hard_values(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows * 2, "doc_id long, text string, spans string, id long").repartition(3)
    found = secrets.scan_secrets(df).collect()
    assert len(found) == 2 * len(TEXTS)
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind != "guess"] == _base(TEXTS[row.doc_id])
    more = {(r.doc_id, TEXTS[r.doc_id][s.start:s.end]) for r in found for s in r.spans if s.kind == "guess"}
    assert more == {(8, "vK9#xQ2!mZ7&pL")}
    assert secrets.scan_secrets(df.limit(0)).count() == 0
