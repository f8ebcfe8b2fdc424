"""Generated strings: Spark expressions agree with plain Python statements of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.functions import scores, text

# Characters that stress the rules: digits, signs, dots, spaces, tabs, letters,
# accented and special-case letters, a Kelvin sign, full-width digits.
ALPHABET = "0123456789+-. \t_abcxyzABCXYZéÉßİK５/:\n"
strings = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=20, max_size=60)


def cast_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if -2**31 <= v < 2**31 else None


def classifier_rule(s):
    m = re.search(r"[0-9]", s or "")
    return int(m.group()) if m else None


def generator_rule(s):
    m = re.search(r"(?<![A-Za-z0-9_])[1-5](?![A-Za-z0-9_])", s or "")
    return int(m.group()) if m else None


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


@settings(max_examples=6, deadline=None)
@given(strings)
def test_cast_score_rule(spark, values):
    values = values + ["2147483647", "2147483648", "-2147483648", " -7.25 "]
    assert run(spark, values, scores.cast_score("v")) == [cast_rule(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(strings)
def test_rating_parsers(spark, values):
    assert run(spark, values, scores.parse_classifier_label("v")) == [classifier_rule(v) for v in values]
    assert run(spark, values, scores.parse_generator_answer("v")) == [generator_rule(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(strings)
def test_tokenize_rule(spark, values):
    want = [re.findall(r"[a-z0-9_]+", v.lower()) for v in values]
    assert run(spark, values, text.tokenize("v")) == want
