"""Race results: race identifiers, pole positions, wins, best finishes and a
season summary per driver.

Exact repeated result rows are sent twice by the feed; the counting questions
collapse them first (``distinct``), which Spark runs as a partial/final hash
aggregate.  A race is (series, season, round).
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.models import sized
from tavola.sources.tables import read_table


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "race_results")


def with_race_id(results: DataFrame) -> DataFrame:
    """All result columns plus ``race_id`` = season '_' round (series not included)."""
    return results.withColumn(
        "race_id", F.concat(F.col("season").cast("string"), F.lit("_"), F.col("round").cast("string"))
    )


def race_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every result row with its race identifier, repeats kept."""
    return with_race_id(_results(spark, base_dir))


def poles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starts from grid 1 per driver and (trimmed) circuit, over all series and seasons."""
    return (
        _results(spark, base_dir)
        .filter(F.col("grid") == 1)
        .distinct()
        .groupBy("driver", F.trim("circuit_id").alias("circuit_id"))
        .agg(F.count(F.lit(1)).alias("first_grid_count"))
    )


def wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins per driver and season over all series."""
    return (
        _results(spark, base_dir)
        .filter(F.col("podium") == 1)
        .distinct()
        .groupBy("season", "driver")
        .agg(F.count(F.lit(1)).alias("first_podium_count"))
    )


def best_finish(spark: SparkSession, base_dir: str, best_is_lowest: bool = True) -> DataFrame:
    """Best finishing position per driver and season (1 is best; NULL when never classified)."""
    agg = F.min("podium") if best_is_lowest else F.max("podium")
    return _results(spark, base_dir).groupBy("season", "driver").agg(agg.alias("best_podium"))


def driver_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starts, poles, wins, top-three finishes and best finish per series, season and driver."""
    return (
        _results(spark, base_dir)
        .distinct()
        .groupBy("series", "season", "driver")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.count_if(F.col("grid") == 1).alias("poles"),
            F.count_if(F.col("podium") == 1).alias("wins"),
            F.count_if(F.col("podium").between(1, 3)).alias("top3"),
            F.min("podium").alias("best_finish"),
        )
    )


# Reference SQL (DuckDB) over the raw table.
RACE_ID_SQL = """
SELECT series, season, round, circuit_id, driver, grid, podium,
       CAST(season AS VARCHAR) || '_' || CAST(round AS VARCHAR) AS race_id FROM race_results"""
POLES_SQL = """
SELECT driver, trim(circuit_id) AS circuit_id, count(*) AS first_grid_count
FROM (SELECT DISTINCT * FROM race_results) WHERE grid = 1 GROUP BY 1, 2"""
WINS_SQL = """
SELECT season, driver, count(*) AS first_podium_count
FROM (SELECT DISTINCT * FROM race_results) WHERE podium = 1 GROUP BY 1, 2"""
BEST_FINISH_SQL = "SELECT season, driver, min(podium) AS best_podium FROM race_results GROUP BY 1, 2"
DRIVER_SEASON_SQL = """
SELECT series, season, driver, count(*) AS races, count(*) FILTER (WHERE grid = 1) AS poles,
       count(*) FILTER (WHERE podium = 1) AS wins, count(*) FILTER (WHERE podium BETWEEN 1 AND 3) AS top3, min(podium) AS best_finish
FROM (SELECT DISTINCT * FROM race_results) GROUP BY 1, 2, 3"""


def circuit_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (trimmed) circuit, the driver(s) with the most poles and the most wins; ties kept.

    Counts are per (circuit, driver) over all series and seasons with exact
    repeats removed; the maxima are taken over these small aggregated rows.
    """
    from tavola.operators.relational import modes_per_group

    counts = (
        _results(spark, base_dir)
        .distinct()
        .groupBy(F.trim("circuit_id").alias("circuit_id"), "driver")
        .agg(F.count_if(F.col("grid") == 1).alias("n_poles"), F.count_if(F.col("podium") == 1).alias("n_wins"))
    )
    poles_top = modes_per_group(counts.filter(F.col("n_poles") > 0), ["circuit_id"], "n_poles").select(
        "circuit_id", F.lit("poles").alias("record"), "driver", F.col("n_poles").alias("n")
    )
    wins_top = modes_per_group(counts.filter(F.col("n_wins") > 0), ["circuit_id"], "n_wins").select(
        "circuit_id", F.lit("wins").alias("record"), "driver", F.col("n_wins").alias("n")
    )
    return poles_top.unionByName(wins_top)


def duels(results: DataFrame) -> DataFrame:
    """How often ``winner`` finished a race ahead of ``loser``; unclassified drivers fight no duel.

    Results meet within their race, whose size the starting grid bounds.
    """
    race = ["series", "season", "round"]
    finishes = results.filter(F.col("podium").isNotNull()).groupBy(*race, "driver").agg(F.min("podium").alias("podium"))
    ahead = finishes.select(*race, F.col("driver").alias("winner"), F.col("podium").alias("_ahead"))
    behind = finishes.select(*race, F.col("driver").alias("loser"), F.col("podium").alias("_behind"))
    return ahead.join(behind, race).filter("_ahead < _behind").groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("n"))


def strengths(results: DataFrame) -> DataFrame:
    """Duels, duels won and strength of every driver, on one scale for all series and seasons.

    A driver of strength w beats one of strength l with probability w / (w + l).
    The logarithms of the strengths are the weights of a logistic regression
    without intercept, which pulls them towards 0: a driver without duels has
    strength 1, and no unbeaten driver an infinite one.
    """
    spark = results.sparkSession
    fought = duels(results).checkpoint()
    names = StringIndexer(inputCol="driver", outputCol="_place", stringOrderType="alphabetAsc").fit(results.select("driver")).labels
    total = fought.agg(F.sum("n")).first()[0]
    logs = [0.0] * len(names)
    if total:
        size = len(names)
        place = spark.createDataFrame(list(enumerate(names)), "_place int, driver string")
        pair = F.udf(lambda first, second: Vectors.sparse(size, {first: 1.0, second: -1.0}), VectorUDT())
        won = F.col("_winner") < F.col("_loser")
        rows = sized(
            fought.join(place.select(F.col("driver").alias("winner"), F.col("_place").alias("_winner")), "winner")
            .join(place.select(F.col("driver").alias("loser"), F.col("_place").alias("_loser")), "loser")
            .select(won.cast("double").alias("label"), F.col("n").cast("double").alias("n"),
                    pair(F.least("_winner", "_loser"), F.greatest("_winner", "_loser")).alias("features"))
        )
        fit = LogisticRegression(weightCol="n", regParam=1.0 / total, fitIntercept=False, standardization=False, maxIter=1000, tol=1e-11)
        logs = fit.fit(rows).coefficients.toArray().tolist()
        rows.unpersist()
    rated = spark.createDataFrame([(name, math.exp(x)) for name, x in zip(names, logs)], "driver string, strength double")
    sides = F.inline(F.array(
        F.struct(F.col("winner").alias("driver"), F.col("n").alias("won")), F.struct(F.col("loser").alias("driver"), F.lit(0).cast("bigint").alias("won"))
    ))
    counts = fought.select("n", sides).groupBy("driver").agg(F.sum("n").alias("duels"), F.sum("won").alias("won"))
    return rated.join(counts, "driver", "left").na.fill(0, ["duels", "won"]).select("driver", "duels", "won", "strength")


def driver_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strength of every driver from who finished ahead of whom, so that drivers who never met can be compared."""
    return strengths(_results(spark, base_dir))


CIRCUIT_RECORDS_SQL = """
WITH c AS (
  SELECT trim(circuit_id) AS circuit_id, driver, count(*) FILTER (WHERE grid = 1) AS n_poles,
         count(*) FILTER (WHERE podium = 1) AS n_wins
  FROM (SELECT DISTINCT * FROM race_results) GROUP BY 1, 2)
SELECT circuit_id, 'poles' AS record, driver, n_poles AS n FROM c
WHERE n_poles > 0 AND n_poles = (SELECT max(n_poles) FROM c c2 WHERE c2.circuit_id = c.circuit_id)
UNION ALL
SELECT circuit_id, 'wins', driver, n_wins FROM c
WHERE n_wins > 0 AND n_wins = (SELECT max(n_wins) FROM c c2 WHERE c2.circuit_id = c.circuit_id)"""
