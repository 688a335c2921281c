"""Parsing of scraped listing text into exact values."""

from decimal import Decimal

import pytest

from shelfstar.operators.cleaning import (
    clean_discount,
    clean_prices,
    clean_rating,
    clean_rating_count,
    parse_listings,
    repair_numerics,
    ParseError,
)
from tests.rows import listing, listings_df


def one(df, col):
    return {r["feed_row"]: r[col] for r in df.collect()}


def test_prices_accept_both_digit_groupings_and_spaces(spark):
    rows = [
        listing(1, discounted_price="₹1,39,900", actual_price="₹139,900"),
        listing(2, discounted_price=" ₹382.40 ", actual_price=" ₹2,896.56\t"),
        listing(3, discounted_price="-₹10", actual_price="call"),
        listing(4, discounted_price=None, actual_price="N/A"),
        listing(5, discounted_price="₹1e5", actual_price="₹.5"),
    ]
    out = clean_prices(parse_listings(listings_df(spark, rows))).collect()
    got = {r.feed_row: (r.discounted_price, r.actual_price, r.price_parse_failed) for r in out}
    assert got[1] == (Decimal("139900"), Decimal("139900"), False)
    assert got[2] == (Decimal("382.40"), Decimal("2896.56"), False)
    assert got[3] == (Decimal("-10"), None, True)
    assert got[4] == (None, None, False)
    assert got[5] == (None, Decimal("0.5"), True)


def test_strict_price_parsing_fails_the_run(spark):
    df = parse_listings(listings_df(spark, [listing(1, actual_price="call")]))
    with pytest.raises(ParseError):
        clean_prices(df, strict=True)


def test_discount_keeps_scale_and_flags_junk(spark):
    rows = [
        listing(1, discount_percentage="28%"),
        listing(2, discount_percentage="28.0%"),
        listing(3, discount_percentage="2800%"),
        listing(4, discount_percentage="lots"),
        listing(5, discount_percentage=None),
    ]
    out = clean_discount(parse_listings(listings_df(spark, rows))).collect()
    got = {r.feed_row: (r.discount_percentage, r.discount_parse_failed) for r in out}
    assert got[1] == (Decimal("28"), False)
    assert got[2] == (Decimal("28"), False)
    assert got[3] == (Decimal("2800"), False)
    assert got[4] == (None, True)
    assert got[5] == (None, False)


def test_junk_or_missing_rating_becomes_zero_and_is_not_rounded(spark):
    rows = [
        listing(1, rating="4"),
        listing(2, rating="5.04"),
        listing(3, rating="|"),
        listing(4, rating="n/r"),
        listing(5, rating=None),
        listing(6, rating=" 4.2 "),
        listing(7, rating="5.004"),
    ]
    got = one(clean_rating(parse_listings(listings_df(spark, rows))), "rating")
    assert got == {
        1: Decimal("4"),
        2: Decimal("5.04"),
        3: Decimal("0"),
        4: Decimal("0"),
        5: Decimal("0"),
        6: Decimal("4.2"),
        7: Decimal("5.004"),
    }


def test_rating_count_zero_tokens_and_failures(spark):
    rows = [
        listing(1, rating_count="1,213"),
        listing(2, rating_count=""),
        listing(3, rating_count=None),
        listing(4, rating_count="many"),
        listing(5, rating_count="0"),
    ]
    out = clean_rating_count(parse_listings(listings_df(spark, rows))).collect()
    got = {r.feed_row: (r.rating_count, r.count_parse_failed) for r in out}
    assert got == {1: (1213, False), 2: (0, False), 3: (0, False), 4: (None, True), 5: (0, False)}


def test_repairs_are_applied_in_order_and_recorded(spark):
    rows = [
        listing(1, discounted_price="-₹10", actual_price="₹200"),
        listing(2, discounted_price="₹300", actual_price="₹200"),
        listing(3, discounted_price="₹150", actual_price="₹200", discount_percentage="1400%"),
        listing(4, rating="7.5"),
        listing(5),
    ]
    out = {r.feed_row: r for r in repair_numerics(parse_listings(listings_df(spark, rows))).collect()}
    assert out[1].discounted_price is None and out[1].repaired == ["discounted_price"]
    assert out[2].discounted_price == Decimal("200") and out[2].repaired == ["discounted_price"]
    assert out[3].discount_percentage == Decimal("25") and out[3].repaired == ["discount_percentage"]
    assert out[4].rating == Decimal("0") and out[4].repaired == ["rating"]
    assert out[5].repaired == []
