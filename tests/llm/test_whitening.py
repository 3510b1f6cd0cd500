import numpy as np
import pytest

from tavola.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, found string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "other") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def _expected(vectors, count):
    numbers = np.floor(1024 * np.array(vectors, float)).astype(np.int64) + 100_000
    centred = numbers - numbers.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(numbers))
    return numbers, values[::-1][:count], centred @ axes[:, ::-1][:, :count], values.sum()


def _coordinates(found):
    return found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(3)
    mixed = draw.standard_normal((400, 12)) * np.geomspace(1000, 0.1, 12) @ np.linalg.qr(draw.standard_normal((12, 12)))[0] + 50
    found = whitening.whiten(_table(spark, mixed)).toPandas().sort_values(["vec_id", "component"])
    numbers, values, projected, total = _expected(mixed, 8)
    expected = projected / np.sqrt(values)
    ours = _coordinates(found)
    np.testing.assert_allclose(ours, expected * np.sign((ours * expected).sum(axis=0)), atol=1e-7)
    np.testing.assert_allclose(found["explained"][found["vec_id"] == 0], values / total, rtol=1e-9)
    exact = ((len(numbers) * numbers - numbers.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found["component"] == 1]["deviation"].tolist() == exact.tolist()
    assert found["identity_error"].max() < 1e-8 and set(found["n"]) == {400}


def test_repeated_and_missing_deviations(spark):
    """Four directions of equal deviation, one larger, and three without any."""
    corners = [sign * size * np.eye(8)[axis] for axis, size in enumerate([3, 1, 1, 1, 1]) for sign in (1, -1)]
    found = whitening.whiten(_table(spark, corners), scale=1024, shift=0).toPandas()
    assert set(found["component"]) == {1, 2, 3, 4, 5}
    assert found["identity_error"].max() < 1e-9
    assert found[found["component"] == 1]["explained"].iloc[0] == pytest.approx(9 / 13)
    assert sorted(found[found["vec_id"] == 0]["explained"])[:4] == pytest.approx([1 / 13] * 4)


def test_unusable_vectors_take_no_part(spark):
    vectors = [[1, 0], None, [0, 1], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 1], [1, 1]]
    found = whitening.whiten(_table(spark, vectors)).toPandas()
    assert set(found["vec_id"]) == {0, 2, 6, 7} and set(found["n"]) == {4}
    assert whitening.whiten(_table(spark, [[1, 2], [1, 2]])).count() == 0
    assert whitening.whiten(_table(spark, [])).count() == 0
    assert whitening.whiten(_table(spark, [None])).count() == 0


def test_components_beyond_the_limit_are_an_error(spark):
    with pytest.raises(Exception, match="too large to whiten"):
        whitening.whiten(_table(spark, [[1e30, 0], [0, 1]])).collect()


def test_fewer_steps_find_a_leading_deviation(spark):
    draw = np.random.default_rng(4)
    wide = draw.standard_normal((300, 40)) * np.r_[30, 10, np.ones(38)]
    model, _ = whitening.fit(whitening.whole(_table(spark, wide)), components=2, steps=12)
    _, values, _, _ = _expected(wide, 2)
    np.testing.assert_allclose(model.deviations**2, values, rtol=1e-6)
