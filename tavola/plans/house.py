"""House-price preparation and models.

Input is a houses table with an ``Id``, the target ``SalePrice`` (missing for
houses not sold yet), numeric columns and text quality/category columns.
Missing values get fixed fills, outliers fixed floors and caps, quality columns
explicit ordinal scales.  The target's cap, its 90th percentile, and the
one-hot positions of the other texts are learned on the training rows.  Least
squares and boosted trees are compared on a held-out fifth chosen by a hash of
the Id.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.features import clip, fill_constants, ordinal_encode, quantile_value, split_label
from tavola.operators.models import boosted, fit_ols, regression_metrics, sized
from tavola.session import model_location, table_location
from tavola.sources.publish import save_model
from tavola.sources.tables import read_table, write_table

TARGET = "SalePrice"
ID = "Id"
# Fill values for missing entries.
FILLS = {
    "LotFrontage": 70, "MasVnrArea": 0, "GarageYrBlt": 2030,
    "Alley": "No Alley", "MasVnrType": "None",
    "BsmtQual": "NB", "BsmtCond": "NB", "BsmtExposure": "NB", "BsmtFinType1": "NB", "BsmtFinType2": "NB",
    "Electrical": "SBrkr", "FireplaceQu": "NF",
    "GarageType": "NG", "GarageFinish": "NG", "GarageQual": "NG", "GarageCond": "NG",
    "PoolQC": "NP", "Fence": "NFE", "MiscFeature": "NM",
}
# Fixed floors and caps of outlying values.
FLOORS = {"YearBuilt": 1924}
CAPS = {"LotFrontage": 125, "LotArea": 17000, "TotalBsmtSF": 2500}
TARGET_CAP_QUANTILE = 0.9
# Text of an entry without one and without a fixed fill; the encoder takes no empty names.
MISSING = "missing"
# Ordinal quality scales, counting up from 0.
_QUALITY = ["Po", ("Fa", "FA"), "TA", "Gd", "Ex"]
SCALES = {
    "ExterQual": _QUALITY, "ExterCond": _QUALITY, "HeatingQC": _QUALITY, "KitchenQual": _QUALITY,
    "BsmtQual": ["NB", *_QUALITY], "BsmtCond": ["NB", *_QUALITY], "FireplaceQu": ["NF", *_QUALITY],
    "GarageQual": ["NG", *_QUALITY], "GarageCond": ["NG", *_QUALITY],
    "BsmtExposure": ["NB", "No", "Mn", "Av", "Gd"],
    "PoolQC": ["NP", ("Fa", "FA"), "TA", "Gd", "Ex"],
}


def cleaned(houses: DataFrame, seed: int = 0) -> DataFrame:
    """Houses after the fixed rules, without gaps beside the target, and with their ``split``: train, test or unsold.

    Every other column is a number or, where it has no order, a text.  The case
    of quality texts doesn't matter, and unknown ones come before the lowest.
    """
    present = set(houses.columns)
    df = fill_constants(houses, {k: v for k, v in FILLS.items() if k in present})
    df = clip(df, {k: v for k, v in FLOORS.items() if k in present}, {k: v for k, v in CAPS.items() if k in present})
    scales = {k: [(step if isinstance(step, str) else step[0]).upper() for step in scale] for k, scale in SCALES.items() if k in present}
    df = ordinal_encode(df.withColumns({name: F.upper(name) for name in scales}), scales)
    gaps = {name: F.coalesce(F.nullif(F.col(name), F.lit("")), F.lit(MISSING)) if kind == "string" else F.coalesce(F.col(name).cast("double"), F.lit(0.0))
            for name, kind in df.dtypes if name not in (ID, TARGET)}
    return df.withColumns(gaps).withColumn("split", F.when(F.col(TARGET).isNull(), "unsold").otherwise(split_label([ID], seed)))


def capped(houses: DataFrame) -> DataFrame:
    """Add ``label``, the price up to the 90th percentile of the training rows."""
    cap = quantile_value(houses.filter(F.col("split") == "train"), TARGET, TARGET_CAP_QUANTILE)
    price = F.col(TARGET).cast("double")
    return houses.withColumn("label", price if cap is None else F.when(price > cap, float(cap)).otherwise(price))


def fit_encoder(train: DataFrame) -> PipelineModel:
    """Gather all columns of a house in a sparse vector, with a place for each text of the training rows."""
    inputs = [(name, kind) for name, kind in train.dtypes if name not in (ID, TARGET, "split", "label")]
    texts = [name for name, kind in inputs if kind == "string"]
    numbers = [name for name, kind in inputs if kind != "string"]
    stages, places = [], []
    if texts:
        places = [f"_place_{name}" for name in texts]
        indexes = [f"_index_{name}" for name in texts]
        stages.append(StringIndexer(inputCols=texts, outputCols=indexes, handleInvalid="keep", stringOrderType="alphabetAsc").fit(train))
        # The indexer's last index stands for texts unseen in training; without it these have no place.
        stages.append(OneHotEncoder(inputCols=indexes, outputCols=places, dropLast=True).fit(stages[0].transform(train)))
    return PipelineModel([*stages, VectorAssembler(inputCols=[*numbers, *places], outputCol="features")])


def prepare(houses: DataFrame, seed: int = 0) -> DataFrame:
    """Id, split, capped target and the sparse feature vector of every house."""
    df = capped(cleaned(houses, seed))
    encoder = fit_encoder(df.filter(F.col("split") == "train"))
    return encoder.transform(df).select(ID, "split", "label", "features")


def fit_models(houses: DataFrame, seed: int = 0) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Least squares and boosted trees with their encodings, and each one's errors on the test rows of ``capped`` houses."""
    known = houses.filter(F.col("split") == "train")
    encoder = fit_encoder(known)
    train = sized(encoder.transform(known).select("label", "features"))
    fitted = {"ols": fit_ols(train), "boosted": boosted(seed=seed).fit(train)}
    train.unpersist()
    models = {name: PipelineModel([*encoder.stages, model]) for name, model in fitted.items()}
    test = houses.filter(F.col("split") == "test")
    rows = [(name, *regression_metrics(model.transform(test)).select("n_test", "r2", "mse", "rmse").first()) for name, model in models.items()]
    return models, houses.sparkSession.createDataFrame(rows, "model string, n_test bigint, r2 double, mse double, rmse double")


def compare_models(houses: DataFrame, seed: int = 0) -> DataFrame:
    """Test n, R^2, MSE and RMSE of least squares and boosted trees."""
    return fit_models(capped(cleaned(houses, seed)), seed)[1]


def refresh(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """The whole house-price job: compare both models, save the better one and price every house.

    Writes both models' errors (``house_metrics``), the better model with its
    encodings, the price of every house (``house_prices``, returned) and of
    those not sold yet (``house_unsold``).
    """
    houses = write_table(capped(cleaned(read_table(spark, base_dir, "house_sales"), seed)), table_location(spark, base_dir, "house_sales_refined"))
    models, metrics = fit_models(houses, seed)
    metrics = write_table(metrics, table_location(spark, base_dir, "house_metrics"))
    better = metrics.orderBy("mse", "model").first()["model"]
    model = PipelineModel.load(save_model(models[better], model_location(spark, base_dir, "house_price")))
    prices = model.transform(houses).select(ID, "split", F.col("label").alias("capped_price"), F.col("prediction").alias("predicted_price"))
    prices = write_table(prices, table_location(spark, base_dir, "house_prices"))
    write_table(prices.filter("split = 'unsold'").select(ID, "predicted_price"), table_location(spark, base_dir, "house_unsold"))
    return prices
