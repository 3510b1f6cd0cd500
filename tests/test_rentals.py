"""Places, prices and matches of rental listings against values worked out by hand or brute force."""

import random

import pytest

from tavola.plans import rentals

LISTINGS = ("title string, type string, interior string, address string, zipcode string, city string, district string, "
            "area_square_meter int, room int, monthly_price_euro int")


def _listing(zipcode, price, address="a 1", type_="Apartment", interior="Furnished", area=50, room=2):
    return (f"{type_} {address}", type_, interior, address, zipcode, "c", "d", area, room, price)


def test_listings_take_the_first_hit_and_meet_in_tiles(spark):
    rows = spark.createDataFrame([_listing("1012AB", 1000), _listing("1012AB", 2000, "a 2"), _listing("1012AC", None), _listing("1012AD", 900), _listing("9999ZZ", 5)], LISTINGS)
    points = spark.createDataFrame([
        ("1012AB", 2, 10.0, 10.0), ("1012AB", 1, 52.37, 4.90), ("1012AC", 1, 52.36, 4.91), ("1012AD", 1, None, None), ("1012AD", 2, 52.0, 4.0),
    ], "postcode string, hit_no int, lat double, lon double")
    located = rentals.locate(rows, points)
    assert sorted((r.zipcode, r.address, r.lat, r.lon) for r in located.collect() if r.lat) == [
        ("1012AB", "a 1", 52.37, 4.90), ("1012AB", "a 2", 52.37, 4.90), ("1012AC", "a 1", 52.36, 4.91)]
    assert located.count() == 5
    # At zoom 12 the first two places lie in one tile of the usual web map.
    tile = rentals.map_tiles(located).collect()
    assert [(r.zoom, r.tile_x, r.tile_y, r.listings) for r in tile] == [(12, 2103, 1346, 3)]
    assert tile[0].avg_price == 1500 and tile[0].center_lat == pytest.approx((2 * 52.37 + 52.36) / 3)


def test_prices_by_single_features(spark):
    rows = spark.createDataFrame([_listing("1012AB", 1000), _listing("1012AC", 2000, type_="House"), _listing("1013AB", 1600, interior="Shell", room=None)], LISTINGS)
    areas = spark.createDataFrame([("Centre", "1012")], "neighborhood string, zipcode_num string")
    found = {(r.feature, r.value, r.type): (r.listings, r.avg_price, r.min_price, r.max_price) for r in rentals.feature_prices(rentals.model_rows(rows, areas)).collect()}
    assert found == {
        ("area_square_meter", "50", "Apartment"): (2, 1300, 1000, 1600), ("area_square_meter", "50", "House"): (1, 2000, 2000, 2000),
        ("room", "2", None): (2, 1500, 1000, 2000), ("room", None, None): (1, 1600, 1600, 1600),
        ("interior", "Furnished", None): (2, 1500, 1000, 2000), ("interior", rentals.UNFURNISHED_LABEL, None): (1, 1600, 1600, 1600),
        ("zipcode_num", "1012", None): (2, 1500, 1000, 2000), ("zipcode_num", "1013", None): (1, 1600, 1600, 1600),
        ("neighborhood", "Centre", None): (2, 1500, 1000, 2000), ("neighborhood", None, None): (1, 1600, 1600, 1600),
    }


def test_matches_equal_brute_force(spark):
    draw = random.Random(4)
    types, interiors, places = ["Apartment", "house ", None], ["Furnished", "Shell", None], ["Centre", "West", None, ""]
    rows = [(draw.choice(types), draw.choice(interiors), draw.choice(places), draw.choice([1, 2, 3, None]), draw.choice([20, 50, 80, None]),
             draw.choice([900, 1000, 1500]), draw.choice(["1", "2", None]), draw.choice(["a", "b", None])) for _ in range(150)]
    wishes = [(i, draw.choice(["APARTMENT", " House\t", None, " ", "Boat"]), draw.choice(interiors), draw.choice(places), draw.choice([-1, 2, 3, None]), draw.choice([50, 81, 10, None]))
              for i in range(200)]
    names = "type string, interior string, neighborhood string, room int, area_square_meter int"
    listed = spark.createDataFrame(rows, names + ", monthly_price_euro int, zipcode string, address string")
    asked = spark.createDataFrame(wishes, "request_id bigint, " + names)
    for r in rentals.matches(asked, listed).collect():
        wish = wishes[r.request_id][1:]
        met = [
            row for row in rows
            if all(not (w or "").strip() or (x is not None and x.strip().lower() == w.strip().lower()) for w, x in zip(wish[:3], row))
            and all(w is None or (x is not None and x >= w) for w, x in zip(wish[3:], row[3:5]))
        ]
        best = min(met, key=lambda row: (row[5], row[6] is None, row[6] or "", row[7] is None, row[7] or ""), default=None)
        assert r.matches == len(met)
        assert (r.min_price, r.zipcode, r.address) == (best[5:] if best else (None, None, None))
        assert r.avg_price == (pytest.approx(sum(row[5] for row in met) / len(met)) if met else None)
    assert rentals.matches(asked, listed.limit(0)).filter("matches = 0 and min_price is null").count() == len(wishes)
