import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavola.operators.features import clip, fit_scaler, ordinal_encode, sample_n, scaled_columns, split_label, undersample


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = fit_scaler(df, ["a", "b"])
    got = df.select(*scaled_columns(["a", "b"], stats)).collect()
    assert [tuple(r) for r in got] == [(-1.0, 0.0), (1.0, 0.0)]


def test_clip_keeps_nulls_and_ordinal_unknown(spark):
    df = spark.createDataFrame([(None, "Gd"), (130.0, "Fa")], "x double, q string")
    out = ordinal_encode(clip(df, upper={"x": 125.0}), {"q": ["Po", "FA", "TA", "Gd", "Ex"]}).collect()
    assert [(r.x, r.q) for r in out] == [(None, 3), (125.0, -1)]


def test_sample_and_split_are_stable(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r.k for r in sample_n(df.repartition(7), 100, "k").collect()}
    b = {r.k for r in sample_n(df.repartition(3), 100, "k").collect()}
    assert a == b and len(a) == 100
    s1 = {r.k for r in df.repartition(5).filter(split_label(["k"]) == "test").collect()}
    s2 = {r.k for r in df.coalesce(1).filter(split_label(["k"]) == "test").collect()}
    assert s1 == s2 and 300 < len(s1) < 500


def test_undersample_balances(spark):
    df = spark.range(0, 500).select(F.col("id").alias("k"), (F.col("id") % 10 == 0).cast("int").alias("y"))
    out = undersample(df, "y", "k").groupBy("y").count().collect()
    assert {r.y: r["count"] for r in out} == {0: 50, 1: 50}


def test_rent_features_vocabularies_and_unknowns(spark):
    from tavola.plans.rent_model import features_frame, fit_encoder, score

    rows = spark.createDataFrame([
        ("1011AA", "a 1", "Apartment", "Furnished", "Old Harbour", 2, 50, 1500),
        ("1011AB", "a 2", "House", "Unfernished", None, 3, 80, 2100),
        ("1011AC", "a 3", "Apartment", "Upholstered", "Canal Ring", None, 60, 1700),
        ("1011AD", "a 4", "Room", "Furnished", "Canal Ring", 1, 250, 900),       # area outlier, still in vocabularies
    ], "zipcode string, address string, type string, interior string, neighborhood string, room int, "
       "area_square_meter int, monthly_price_euro int")
    feats = {r.zipcode: r.features for r in features_frame(rows).collect()}
    assert set(feats) == {"1011AA", "1011AB", "1011AC"}
    # types: Apartment, House, Room; interiors: Furnished, Unfernished, Upholstered; areas: Canal Ring, Old Harbour
    assert feats["1011AA"] == [1, 0, 0, 1, 0, 0, 0, 1, 2, 50]
    assert feats["1011AB"] == [0, 1, 0, 0, 1, 0, 0, 0, 3, 80]
    assert feats["1011AC"] == [1, 0, 0, 0, 0, 1, 1, 0, 0, 60]
    enc = fit_encoder(rows)
    unseen = spark.createDataFrame([("z", "q", "Boat", None, "Mars", 9, 10)],
                                   "zipcode string, address string, type string, interior string, neighborhood string, "
                                   "room int, area_square_meter int")
    vec = enc.transform(unseen).first().features.toArray().tolist()
    assert vec == [0, 0, 0, 0, 0, 0, 0, 0, 9, 10]
    assert score is not None
