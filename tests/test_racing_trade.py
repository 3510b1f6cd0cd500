import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.plans import racing
from tests.oracle import assert_matches
from tests.tables import write


@pytest.fixture(scope="module")
def race_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("race"))
    write(d, "race_results", "series string, season int, round int, circuit_id string, driver string, grid int, podium int", [
        ("S1", 2004, 7, "monza", "ann", 1, 1),
        ("S1", 2004, 7, "monza", "ann", 1, 1),        # exact repeat
        ("S1", 2004, 7, "monza", "bob", 2, None),
        ("S1", 2004, 8, "monza ", "ann", 1, 3),       # trailing space
        ("S2", 2004, 7, "spa", "bob", 1, 2),
        ("S2", 2005, 1, "spa", "bob", 0, None),
    ])
    return d


@pytest.mark.parametrize("name", ["race_id", "poles", "wins", "best_finish", "driver_season"])
def test_racing_matches_sql(spark, race_dir, name):
    assert_matches(getattr(racing, name)(spark, race_dir), race_dir, getattr(racing, name.upper() + "_SQL"))


def test_racing_semantics(spark, race_dir):
    poles = {(r.driver, r.circuit_id): r.first_grid_count for r in racing.poles(spark, race_dir).collect()}
    assert poles[("ann", "monza")] == 2
    best = {(r.season, r.driver): r.best_podium for r in racing.best_finish(spark, race_dir).collect()}
    assert best[(2004, "ann")] == 1 and best[(2005, "bob")] is None
    ids = {r.race_id for r in racing.race_id(spark, race_dir).collect()}
    assert "2004_7" in ids


def _flows(spark):
    inputs = spark.createDataFrame([
        (1, 1, "G", "a", 600), (1, 2, "G", "a", 300), (1, 3, "G", "a", 100), (1, 2, "G", "b", 50),
        (1, 1, "G", "b", 150), (2, 1, "H", "c", 1000), (2, 2, "H", "c", 1000), (1, 3, "H", "c", 0),
    ], "home int, country int, sector_group string, sector_name string, value bigint")
    prod = inputs.groupBy("home", "sector_group", "sector_name").agg((F.sum("value") * 2).alias("production"))
    return inputs, prod


def test_driver_strengths_balance_expected_and_won_duels(spark):
    draw = random.Random(2)
    skill = {f"d{i}": i / 3 for i in range(8)}
    rows = []
    for number in range(40):
        field = sorted(draw.sample(sorted(skill), 5), key=lambda d: draw.gauss(-skill[d], 1))
        rows += [("S", 2000, number, driver, None if draw.random() < 0.1 else place) for place, driver in enumerate(field, 1)]
    rows += [*rows[:3], ("S", 2001, 1, "alone", 1), ("S", 2001, 2, "unplaced", None)]
    schema = "series string, season int, round int, driver string, podium int"
    found = {r.driver: r for r in racing.strengths(spark.createDataFrame(rows, schema)).collect()}
    gradient, won, duels = ({d: 0.0 for d in found} for _ in range(3))
    races = {}
    for _, season, number, driver, podium in set(rows):
        races.setdefault((season, number), []).append((driver, podium))
    for field in races.values():
        for a, first in field:
            for b, second in field:
                if first and second and first < second:
                    lost = found[b].strength / (found[a].strength + found[b].strength)
                    gradient[a] -= lost
                    gradient[b] += lost
                    won[a] += 1
                    duels[a] += 1
                    duels[b] += 1
    assert {d: (r.duels, r.won) for d, r in found.items()} == {d: (duels[d], won[d]) for d in found}
    assert max(abs(gradient[d] + np.log(found[d].strength)) for d in found) < 1e-3
    assert found["alone"].strength == found["unplaced"].strength == 1 and found["d7"].strength > found["d0"].strength
    turned = spark.createDataFrame([(*r[:4], r[4] and -r[4]) for r in rows], schema)
    for r in racing.strengths(turned).collect():
        assert r.strength == pytest.approx(1 / found[r.driver].strength, rel=1e-3)
    unplaced = racing.strengths(spark.createDataFrame(rows[-1:], schema)).collect()
    assert [tuple(r) for r in unplaced] == [("unplaced", 0, 0, 1.0)]
