"""Ratios and shares against exact fractions."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions.rounding import mean_rounded, ratio_rounded, share_rounded


def rounded(value, limit=10**8):
    """``value`` to two places, half away from zero; None when it needs more than ten digits."""
    with localcontext(prec=80):
        cents = abs(value) * 100
        whole = int(cents) + (cents - int(cents) >= Fraction(1, 2))
        out = Decimal(whole) / 100 * (-1 if value < 0 else 1)
    return out.quantize(Decimal("0.01"), ROUND_HALF_UP) if abs(out) < limit else None


money = st.one_of(st.integers(-(10**6), 10**6), st.integers(-(10**18), 10**18)).map(lambda n: Decimal(n) / 100)
counts = st.one_of(st.integers(0, 2000), st.integers(0, 2**62))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(money, money, counts, counts), min_size=1, max_size=40))
def test_ratios_are_rounded_once(spark, rows):
    df = spark.createDataFrame(rows, "a decimal(22,2), b decimal(22,2), m bigint, n bigint")
    found = df.select(ratio_rounded("a", "b", factor=100), ratio_rounded("a", "b"), share_rounded("m", "n")).collect()
    for (a, b, m, n), row in zip(rows, found):
        exact = [Fraction(a) * 100 / Fraction(b), Fraction(a) / Fraction(b)] if b else [None, None]
        exact.append(Fraction(100 * m, n) if n else None)
        assert list(row) == [x if x is None else rounded(x) for x in exact], (a, b, m, n)


def test_near_ties(spark):
    row = spark.createDataFrame([(Decimal("-0.45"), Decimal("1000.01"), 50, 1_000_003)], "a decimal(11,2), b decimal(10,2), m bigint, n bigint")
    assert row.select(ratio_rounded("a", "b", factor=100)).first()[0] == Decimal("-0.04")
    assert row.select(share_rounded("m", "n")).first()[0] == Decimal("0.00")


def test_a_mean_that_does_not_fit_is_null_and_spares_other_groups(spark):
    df = spark.createDataFrame([("a", Decimal(10**9)), ("b", Decimal(5))], "g string, x decimal(18,2)")
    assert dict(df.groupBy("g").agg(mean_rounded(F.col("x"))).collect()) == {"a": None, "b": Decimal("5.00")}
