"""Property tests of the text and rounding helpers against plain-Python definitions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizlens.functions import is_missing, parse_id_list, round_ratio, strip_units

PIECE = st.one_of(
    st.integers(min_value=0, max_value=3000).map(str),
    st.sampled_from(["", "x", "4.5", "-3", "+7", "null", "2 6"]),
)
LIST_TEXT = st.one_of(
    st.none(),
    st.lists(PIECE, max_size=6).flatmap(
        lambda ps: st.lists(st.sampled_from([",", ", ", " , ", ",  "]), min_size=len(ps), max_size=len(ps))
        .map(lambda seps: "".join(p + s for p, s in zip(ps, seps)).rstrip(", "))
    ),
)


def _parse(text):
    if text is None or text.strip().lower() in ("", "null"):
        return []
    out = []
    for piece in text.split(","):
        p = piece.strip(" ")
        if p.lstrip("+-").isdigit() and p[:1] not in (" ",) and -2**31 <= int(p) < 2**31:
            out.append(int(p))
    return out


@settings(max_examples=60, deadline=None)
@given(st.lists(LIST_TEXT, min_size=1, max_size=40))
def test_parse_id_list_matches_a_plain_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v STRING")
    got = [r[0] for r in df.select(parse_id_list(F.col("v"))).collect()]
    assert got == [_parse(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**7)), min_size=1, max_size=50),
       st.integers(0, 4))
def test_round_ratio_matches_decimal_rounding(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n BIGINT, d BIGINT")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), places)).collect()]
    q = Decimal(1).scaleb(-places)
    want = [float((Decimal(n) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" nulNUL0123456789.kmins", max_size=8)),
                min_size=1, max_size=40))
def test_missing_and_units(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v STRING")
    rows = df.select(is_missing(F.col("v")), strip_units(F.col("v"))).collect()
    for t, (missing, digits) in zip(texts, rows):
        assert missing == (t is None or t.strip(" ").lower() in ("", "null"))
        expected = None if t is None else "".join(c for c in t if not (c.isalpha() or c == " "))
        assert digits == (expected or None)
