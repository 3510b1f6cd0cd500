"""Monthly-rent model: feature encoding, model comparison, saving and scoring.

Categorical inputs (type, interior, neighbourhood) are encoded by a fitted
``StringIndexer`` + ``OneHotEncoder`` pair whose vocabularies are the sorted
distinct values of the training rows; an unseen or NULL value encodes as all
zeros.  The encoders travel inside the saved ``PipelineModel`` together with
the regression, so scoring needs nothing but the saved model.  Rows are split
80/20 by a hash of (zipcode, address).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.features import split_label
from tavola.operators.models import boosted, fit_ols, lasso, regression_metrics, sized
from tavola.operators.profiling import fit_line
from tavola.plans.rentals import drop_outliers, listings, model_rows
from tavola.session import model_location, table_location
from tavola.sources import publish
from tavola.sources.tables import read_table, write_table

CATEGORICAL = ["type", "interior", "neighborhood"]
NUMERIC = ["room", "area_square_meter"]
LABEL = "monthly_price_euro"
KEY = ["zipcode", "address"]
MODEL_NAME = "rent_lasso"
LASSO_ALPHA = 1.0
# Limits of the request form: rooms 1..5 and area 20..200 m2 (inclusive).
ROOM_RANGE = (1, 5)
AREA_RANGE = (20, 200)


def fit_encoder(rows: DataFrame) -> PipelineModel:
    """Vocabularies of the categorical columns and the assembly of the feature vector."""
    numeric_sql = ", ".join(f"CAST(coalesce({c}, 0) AS DOUBLE) AS _num_{c}" for c in NUMERIC)
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"_idx_{c}" for c in CATEGORICAL],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        # The indexer's last index is its bucket for NULL and unseen values; dropping the
        # last category leaves one slot per vocabulary entry and all zeros for that bucket.
        OneHotEncoder(inputCols=[f"_idx_{c}" for c in CATEGORICAL], outputCols=[f"_vec_{c}" for c in CATEGORICAL],
                      dropLast=True),
        SQLTransformer(statement=f"SELECT *, {numeric_sql} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_vec_{c}" for c in CATEGORICAL] + [f"_num_{c}" for c in NUMERIC],
                        outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(rows)


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_rows(listings(spark, base_dir), read_table(spark, base_dir, "postcode_areas"))


def features_frame(rows: DataFrame) -> DataFrame:
    """Model input rows (outliers removed) with the feature array, vocabularies fitted on ``rows``."""
    enc = fit_encoder(rows)
    out = enc.transform(drop_outliers(rows))
    return out.select(
        *KEY, *CATEGORICAL, *NUMERIC, LABEL, vector_to_array("features").alias("features")
    ).select("zipcode", "address", "type", "interior", "neighborhood", "room", "area_square_meter", LABEL, "features")


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rent model's input rows with their feature arrays."""
    return features_frame(_rows(spark, base_dir))


def fit_models(rows: DataFrame, seed: int = 0):
    """Fit OLS, boosted trees and Lasso on the training rows.

    Returns (models by name, test rows).  Each model is a full pipeline
    (encoders + regression) that scores raw rows.
    """
    enc = fit_encoder(rows)
    data = drop_outliers(rows).withColumn("split", split_label(KEY, seed)).withColumn("label", F.col(LABEL).cast("double"))
    train = sized(enc.transform(data.filter(F.col("split") == "train")).select("label", "features"))
    test = data.filter(F.col("split") == "test")
    fitted = {
        "ols": fit_ols(train),
        "boosted": boosted(seed=seed).fit(train),
        "lasso": lasso(LASSO_ALPHA).fit(train),
    }
    train.unpersist()
    models = {name: PipelineModel(stages=[*enc.stages, m]) for name, m in fitted.items()}
    return models, test


def save_model(model: PipelineModel, location: str) -> str:
    """Save the pipeline as a new version under ``location``; returns its path."""
    return publish.save_model(model, location)


def load_model(spark: SparkSession, location: str) -> PipelineModel | None:
    """The newest saved pipeline under ``location``, or None."""
    path = publish.latest_model_path(spark, location)
    return PipelineModel.load(path) if path else None


def models(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Test metrics of the three regressions; the Lasso pipeline is saved for scoring."""
    fitted, test = fit_models(_rows(spark, base_dir), seed)
    save_model(fitted["lasso"], model_location(spark, base_dir, MODEL_NAME))
    out = None
    for name in ("ols", "boosted", "lasso"):
        m = regression_metrics(fitted[name].transform(test)).select(
            F.lit(name).alias("model"), "n_test", "r2", "mse", "rmse"
        )
        out = m if out is None else out.unionByName(m)
    return out


def fit_lines(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Least-squares line of predicted on actual rent over the test rows, per model."""
    fitted, test = fit_models(_rows(spark, base_dir), seed)
    out = None
    for name in ("ols", "boosted", "lasso"):
        line = fit_line(fitted[name].transform(test), "label", "prediction").select(F.lit(name).alias("model"), "*")
        out = line if out is None else out.unionByName(line)
    return out


def saved_or_trained(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The saved Lasso pipeline of ``base_dir``; trained and saved first when there is none."""
    location = model_location(spark, base_dir, MODEL_NAME)
    model = load_model(spark, location)
    if model is None:
        models(spark, base_dir)
        model = load_model(spark, location)
    return model


def score(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Predicted rent (2 decimals, half-even) and a validity flag for each request."""
    valid = F.col("room").between(*ROOM_RANGE) & F.col("area_square_meter").between(*AREA_RANGE)
    scored = model.transform(requests)
    return scored.select(
        "zipcode", "address",
        F.bround("prediction", 2).alias("predicted_price"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def score_requests(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Score ``requests`` with the saved model and write them as ``rent_scores``."""
    return write_table(score(saved_or_trained(spark, base_dir), requests),
                       table_location(spark, base_dir, "rent_scores"))


def train_and_publish(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """The rental job end to end.

    Extracts cards (``listings_raw``), cleans (``listings``), locates
    (``listings_geo``), prepares features, fits and saves the Lasso pipeline,
    scores every modelled listing as a request (``rent_scores``) and returns
    the model comparison.
    """
    from tavola.plans import rentals

    rentals.extract(spark, base_dir)
    clean = rentals.clean(spark, base_dir)
    rentals.geocode(spark, base_dir)
    rows = model_rows(clean, read_table(spark, base_dir, "postcode_areas"))
    fitted, test = fit_models(rows, seed)
    location = model_location(spark, base_dir, MODEL_NAME)
    save_model(fitted["lasso"], location)
    requests = drop_outliers(rows).select(*KEY, *CATEGORICAL, *NUMERIC)
    write_table(score(load_model(spark, location), requests), table_location(spark, base_dir, "rent_scores"))
    out = None
    for name in ("ols", "boosted", "lasso"):
        m = regression_metrics(fitted[name].transform(test)).select(
            F.lit(name).alias("model"), "n_test", "r2", "mse", "rmse"
        )
        out = m if out is None else out.unionByName(m)
    return out
