"""Category path normalisation and levels."""

from pyspark.sql import functions as F

from shelfstar.functions import hierarchy as H
from tests.rows import listing, listings_df


def paths(spark, categories):
    rows = [listing(i, category=c) for i, c in enumerate(categories)]
    df = listings_df(spark, rows)
    segs = H.segments(F.col("category"))
    out = df.select(
        "feed_row",
        segs.alias("segs"),
        H.path(segs).alias("path"),
        H.leaf(segs).alias("leaf"),
        H.depth(segs).alias("depth"),
        H.path_repeat_leaf(segs).alias("rpath"),
        H.depth_repeat_leaf(segs).alias("rdepth"),
        *H.levels(segs),
    ).orderBy("feed_row")
    return out.collect()


def brute_force_split(text):
    """Brute-force statement of the rule: split at every pipe, strip each
    piece of Unicode white space, drop empty pieces."""
    return [p.strip() for p in (text or "").split("|") if p.strip()]


def test_spacing_and_doubled_separators_normalise(spark):
    cats = [" A || B |", "A|B", "\tA | B ", "A|| |B|", "|A|B|"]
    for r in paths(spark, cats):
        assert r.path == "A|B"
        assert r.depth == 2 and r.leaf == "B"
    single = paths(spark, ["|A|"])[0]
    assert single.path == "A" and single.depth == 1


def test_empty_missing_and_blank(spark):
    for r in paths(spark, [None, "", "  ", "|", " | | "]):
        assert r.segs == [] and r.path == "" and r.leaf is None and r.depth == 0
        assert r.rpath == "" and r.rdepth == 0


def test_matches_brute_force_split_on_odd_text(spark):
    # Made-up category text with odd spacing, case and unicode.
    cats = [
        "Home&Kitchen|Kitchen & Dining | Cookware",
        "a|A|ä| Straße |x |　y",
        "One",
        "1|2|3|4|5|6|7|8|9",
        "Cables,Chargers||Power  Banks |",
    ]
    got = paths(spark, cats)
    for r, c in zip(got, cats):
        assert r.segs == brute_force_split(c)
        assert r.path == "|".join(brute_force_split(c))


def test_levels_pad_and_too_deep_keeps_leaf(spark):
    r = paths(spark, ["1|2|3|4|5|6|7|8|9"])[0]
    assert [r[f"cat_l{i}"] for i in range(1, 8)] == ["1", "2", "3", "4", "5", "6", "7"]
    assert r.leaf == "9" and r.depth == 9
    assert r.rpath == "1|2|3|4|5|6|7|9" and r.rdepth == 8
    short = paths(spark, ["A|B"])[0]
    assert short.rpath == "A|B|B" and short.rdepth == 3
    assert short.cat_l3 is None
