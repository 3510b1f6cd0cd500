import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tavola.plans import rentals
from tavola.sources import cards, publish
from tavola.sources.cards import card_extractor, extract_cards
from tests.tables import write

# Made-up search-result pages for the test, with the markup problems real pages have.
PAGE = """<html><head><script>var t = "<section class='listing-search-item--for-rent'><p>fake</p></section>";</script></head>
<body><div class="ad"><p>Advertisement<br></div>
<section class="listing-search-item listing-search-item--for-rent">
<h2><a class="listing-search-item__link listing-search-item__link--title" href="/1">
   Apartment Somestraat 12-2
 </a></h2>
<div class="listing-search-item__sub-title">
   1069 GW Lindhaven (Lakeside)
</div>
<div class="listing-search-item__price">&euro;1,980 per month</div>
<ul><li class="illustrated-features__item illustrated-features__item--surface-area">75 m²</li>
<li class="illustrated-features__item illustrated-features__item--number-of-rooms">3 rooms</li>
<li class="illustrated-features__item illustrated-features__item--interior"> Furnished </li></ul>
<p class="listing-search-item__description">long text without a closing tag
</section>
<section class="listing-search-item listing-search-item--for-rent">
<h2><a class="listing-search-item__link--title">House Otherweg 3</a></h2>
<div class="listing-search-item__sub-title">1011 AB Lind Haven (Old Side)</div>
<div class="listing-search-item__price">Price on request</div>
<ul><li class="illustrated-features__item--surface-area">120 m²</li><li class="illustrated-features__item--number-of-rooms">5 rooms</li></ul>
</section>
<section class="listing-search-item listing-search-item--for-rent">
<h2><a class="listing-search-item__link--title">Apartment Somestraat 12-2</a></h2>
<div class="listing-search-item__sub-title">1069 GW Lindhaven (Lakeside)</div>
<div class="listing-search-item__price">€ 2,100 per month</div>
</section>
</body></html>"""


def test_extractor_handles_broken_markup():
    out = pd.concat(list(card_extractor()(iter([pd.DataFrame({"page_id": [7, 8], "html": [PAGE, "<p>error page"]})]))))
    assert list(out.card_pos) == [1, 2, 3] and set(out.page_id) == {7}
    first = out.iloc[0]
    assert first.title == "Apartment Somestraat 12-2"
    assert first.zipcode == "1069 GW Lindhaven (Lakeside)"
    assert first.price == "€1,980 per month" and first.area == "75 m²" and first.room == "3 rooms"
    assert first.interior == " Furnished "
    assert out.iloc[1].interior == "Not Mentioned"
    assert out.iloc[2].area is None


def test_clean_listings(spark, tmp_tables):
    write(tmp_tables, "listing_pages", "page_id bigint, url string, fetched_at timestamp_ntz, html string",
          [(7, "u", dt.datetime(2022, 1, 1), PAGE), (9, "u", dt.datetime(2022, 1, 1, 1), PAGE)])
    raw = extract_cards(spark.read.parquet(f"{tmp_tables}/listing_pages.parquet"))
    assert raw.count() == 6
    rows = {(r.zipcode, r.address): r for r in rentals.clean_cards(raw).collect()}
    assert len(rows) == 2
    a = rows[("1069GW", "Somestraat 12-2")]
    assert (a.type, a.city, a.district, a.area_square_meter, a.room, a.monthly_price_euro) == (
        "Apartment", "Lindhaven", "Lakeside", 75, 3, 1980)
    b = rows[("1011AB", "Otherweg 3")]
    assert b.city == "Lind" and b.district == "Haven Old Side" and b.monthly_price_euro is None


def test_price_changes(spark, tmp_tables):
    write(tmp_tables, "listing_pages", "page_id bigint, url string, fetched_at timestamp_ntz, html string",
          [(7, "u", dt.datetime(2022, 1, 1), PAGE)])
    rows = [tuple(r) for r in rentals.price_changes(spark, tmp_tables).collect()]
    assert rows == [("1069GW", "Somestraat 12-2", 7, 7, 1980, 2100)]


def test_listing_age(spark, tmp_tables):
    write(tmp_tables, "listing_pages", "page_id bigint, url string, fetched_at timestamp_ntz, html string",
          [(7, "u", dt.datetime(2022, 1, 1), PAGE), (9, "u", dt.datetime(2022, 1, 4, 1), PAGE)])
    rows = {(r.zipcode, r.address): r for r in rentals.listing_age(spark, tmp_tables).collect()}
    a = rows[("1069GW", "Somestraat 12-2")]
    assert (a.sightings, a.days_listed, a.first_price, a.last_price) == (4, 3, 1980, 2100)


def test_missing_end_tags_neither_alter_nor_swallow_cards():
    card = '<section class="listing-search-item--for-rent"><a class="listing-search-item__link--title">House {0}</a><ul>'
    area, room = (f'<li class="illustrated-features__item--{name}">' for name in ("surface-area", "number-of-rooms"))
    html = card.format(1) + f"{area}75 m²{room}3 rooms</ul>" + card.format(2) + f"{area}80 m²</li>{room}4 rooms</li></ul></section>"
    (found,) = card_extractor()(iter([pd.DataFrame({"page_id": [1], "html": [html]})]))
    cards = [(r.title, r.area, r.room) for r in found.itertuples()]
    assert [tuple(x.strip() for x in card) for card in cards] == [("House 1", "75 m²", "3 rooms"), ("House 2", "80 m²", "4 rooms")]


def test_pages_are_parsed_once(spark, tmp_path, monkeypatch):
    """A second file arrives, a run stops before it is done, and a file changes."""
    folder, location = tmp_path / "listing_pages.parquet", str(tmp_path / "parsed")
    os.makedirs(folder)
    parsed = []
    monkeypatch.setattr(cards, "extract_cards", lambda pages: parsed.append(sorted(r.page_id for r in pages.collect())) or extract_cards(pages))

    def store(name, *pages):
        write(str(folder), name, "page_id bigint, html string", pages)

    def found():
        rows = cards.parsed_cards(spark.read.parquet(str(folder)), location).collect()
        return sorted((row.page_id, row.card_pos) for row in rows)

    store("a", (7, PAGE), (8, "<p>error page"))
    assert found() == found() == [(7, 1), (7, 2), (7, 3)] and parsed == [[7, 8]]
    store("b", (9, PAGE))
    monkeypatch.setattr(cards, "log_version", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        found()
    monkeypatch.setattr(cards, "log_version", publish.log_version)
    assert len(found()) == 6 and parsed[1:] == [[9], [9]]
    store("a", (7, "<p>sold"), (8, PAGE), (10, PAGE))
    os.utime(folder / "a.parquet", (2_000_000_000, 2_000_000_000))
    assert {page_id for page_id, _ in found()} == {8, 9, 10} and len(found()) == 9
    assert parsed[3:] == [[7, 8, 10]]


def test_price_changes_of_recognised_listings(spark, tmp_tables):
    other = PAGE.replace("1,980", "2,050").replace("House Otherweg 3", "House")
    write(tmp_tables, "listing_pages", "page_id bigint, url string, fetched_at timestamp_ntz, html string",
          [(7, "u", dt.datetime(2022, 1, 1), PAGE), (9, "u", dt.datetime(2022, 1, 2), other)])
    rows = [(r.old_page_id, r.page_id, r.old_price, r.new_price) for r in rentals.price_changes(spark, tmp_tables).collect()]
    assert sorted(rows) == [(7, 7, 1980, 2100), (7, 9, 2100, 2050), (9, 9, 2050, 2100)]


def test_tasks_hold_few_pages_at_a_time(spark, monkeypatch):
    def sizes():
        def extract(batches):
            for batch in batches:
                yield pd.DataFrame({name: [None] for name in names} | {"page_id": [int(batch["html"].str.len().sum())], "card_pos": [len(batch)]})[names]
        names = [field.split()[0] for field in cards.CARD_SCHEMA.split(", ")]
        return extract

    monkeypatch.setattr(cards, "card_extractor", sizes)
    # Long made-up pages without cards.
    pages = spark.range(0, 1600, 1, 8).select(F.col("id").alias("page_id"), F.repeat(F.lit("<p>x</p>"), 12_500).alias("html"))
    held = extract_cards(pages).collect()
    assert sum(row.card_pos for row in held) == 1600
    assert max(row.page_id for row in held) < 6 << 20
