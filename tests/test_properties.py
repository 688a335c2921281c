"""Randomised checks of the text rules against plain-Python statements of
them, on one batch of generated rows (one Spark job per property)."""

import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from shelfstar.functions import hierarchy as H
from shelfstar.functions.parsing import parse_price, parse_rating_count
from shelfstar.functions.text import UNICODE_SPACE_CHARS

SPACES = "\t\n  　 "


def _random_categories(n, seed=7):
    rng = random.Random(seed)
    pieces = ["Home", "Kitchen & Dining", "ä", "Cables,USB", "x", "", " ", "\t", " "]
    out = []
    for _ in range(n):
        parts = [rng.choice(pieces) for _ in range(rng.randint(0, 9))]
        text = "".join(p + rng.choice(["|", "||", " | ", "|　", "|\t"]) for p in parts)
        out.append(rng.choice(["", " ", "\t"]) + text + rng.choice(["", "|", " "]))
    return out


def _split(text):
    return [p.strip(UNICODE_SPACE_CHARS) for p in text.split("|") if p.strip(UNICODE_SPACE_CHARS)]


def test_segments_match_the_split_rule(spark):
    cats = _random_categories(400)
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cats)], "i int, category string")
    segs = H.segments(F.col("category"))
    got = {r.i: (r.s, r.p) for r in df.select("i", segs.alias("s"), H.normalised_path(F.col("category")).alias("p")).collect()}
    for i, c in enumerate(cats):
        assert got[i][0] == _split(c), repr(c)
        assert got[i][1] == "|".join(_split(c)), repr(c)
        # Splitting the joined segments again gives the same list.
        assert _split(got[i][1]) == got[i][0]


NUMBER = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")


def _price(text):
    if text is None:
        return None, False
    t = text.replace("₹", "").replace(",", "").strip(UNICODE_SPACE_CHARS)
    if NUMBER.fullmatch(t):
        return Decimal(t), False
    return None, True


def _count(text):
    if text is None:
        return 0, False
    t = text.replace(",", "")
    if t in ("", "nan"):
        return 0, False
    if re.fullmatch(r"[0-9]+", t):
        return int(t), False
    return None, True


def test_number_parsers_match_their_rules(spark):
    rng = random.Random(11)
    alphabet = "0123456789.,-₹ " + "\t " + "ea+"
    texts = [None] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(600)]
    texts += ["₹1,39,900", " ₹2,896.56 ", "-₹10", "5.", ".5", "-.5", "1e5", "+5", "1.2.3", "nan", "", "0"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    price = parse_price(F.col("t"))
    count = parse_rating_count(F.col("t"))
    rows = df.select("i", price.value.alias("pv"), price.failed.alias("pf"), count.value.alias("cv"), count.failed.alias("cf")).collect()
    for r in rows:
        t = texts[r.i]
        want_value, want_failed = _price(t)
        assert (r.pv, r.pf) == (want_value, want_failed), repr(t)
        assert (r.cv, r.cf) == _count(t), repr(t)
