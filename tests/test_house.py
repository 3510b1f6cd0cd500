import random

import pytest

from tavola.plans import house
from tavola.sources.tables import read_written
from tavola.session import table_location

SCHEMA = "Id bigint, LotArea int, GrLivArea int, ExterQual string, Neighborhood string, Fence string, SalePrice int"
STEPS = {"po": 0, "FA": 1, "TA": 2, "gd": 3, "Ex": 4}


def _houses(count, places):
    """Made-up houses whose price is a plain sum of their size and quality."""
    draw = random.Random(5)
    rows = []
    for i in range(count):
        area, quality = draw.randint(50, 300), draw.choice(list(STEPS))
        price = 1000 * area + 20_000 * STEPS[quality] + draw.randint(-2000, 2000)
        rows.append((i, draw.choice([None, 5000, 90_000]), area, quality, i % 50 and f"place {i % places}" or draw.choice([None, ""]), None, None if i % 9 == 0 else price))
    return rows


def test_refresh_recovers_a_planted_price(spark, tmp_path):
    rows = _houses(1500, 12)
    rows.append((9999, None, 120, None, "never seen", "new text", None))
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "house_sales.parquet"))
    found = {row.Id: row for row in house.refresh(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all(row.predicted_price is not None for row in found.values())
    train = sorted(price for i, *_, price in rows if found[i].split == "train")
    place = 0.9 * (len(train) - 1)
    cap = train[int(place)] + (place % 1) * (train[int(place) + 1] - train[int(place)])
    for i, *_, price in rows:
        assert found[i].capped_price == (None if price is None else pytest.approx(min(price, cap)))
        assert (found[i].split == "unsold") == (price is None)
    metrics = {row.model: row for row in read_written(spark, table_location(spark, str(tmp_path), "house_metrics")).collect()}
    assert set(metrics) == {"ols", "boosted"} and max(row.r2 for row in metrics.values()) > 0.97
    unsold = read_written(spark, table_location(spark, str(tmp_path), "house_unsold"))
    assert {row.Id for row in unsold.collect()} == {i for i, *_, price in rows if price is None}


def test_many_categories_stay_sparse(spark):
    """More places than a dense vector could reasonably hold."""
    found = house.prepare(spark.createDataFrame(_houses(26_000, 20_500), SCHEMA)).first().features
    assert found.size > 12_000 and len(found.indices) < 10
