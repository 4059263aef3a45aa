"""The text-to-number grammar against a plain Python statement of it, on generated strings."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions.parsing import parse_count, parse_decimal

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
SPACES = " \t\n  "
ALPHABET = "0123456789.eE+-_a" + SPACES


def expected_decimal(text):
    if text is None:
        return None
    core = text.strip(SPACES)
    if not NUMBER.fullmatch(core):
        return None
    try:
        value = Decimal(core)
        if abs(value) >= Decimal("1e14"):
            return None
        return value.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def expected_count(text):
    if text is None:
        return None
    core = text.strip(SPACES)
    if not INTEGER.fullmatch(core):
        return None
    value = int(core)
    return value if -(2**63) <= value < 2**63 else None


texts = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=300)


@settings(max_examples=6, deadline=None)
@given(texts)
def test_numbers_follow_the_grammar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_decimal(F.col("s")).alias("d"), parse_count(F.col("s")).alias("c")).collect()
    assert [r.d for r in got] == [expected_decimal(v) for v in values]
    assert [r.c for r in got] == [expected_count(v) for v in values]
