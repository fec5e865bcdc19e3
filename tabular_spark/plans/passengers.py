"""Passenger survival study: group rates, fare bins, rule classifiers, imputation and a forest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabular_spark.functions.columns import (assign_bin, blank_to_null, cap_values, fixed_width_bin,
                                             nan_to_null, strip_whitespace)
from tabular_spark.operators.deep_forest import forest_scores
from tabular_spark.operators.features import column_median, column_mode, fill_group_median
from tabular_spark.operators.ordering import prefix_sum, with_row_index
from tabular_spark.operators.splits import seeded_order_key
from tabular_spark.session import checkpoint_root
from tabular_spark.sources.io import read_csv, write_predictions
from tabular_spark.sources.tables import SCHEMAS, read_table

# Fare brackets of width 10; 40 and above share the top bracket (3).
FARE_BIN_WIDTH = 10.0
FARE_BINS = 4
# Codes of the sex column used as a model feature.
SEX_CODES = {"female": 0, "male": 1}


def _train(spark, root):
    return read_table(spark, root, "passengers_train")


def _test(spark, root):
    return read_table(spark, root, "passengers_test")


def fare_bin(df: DataFrame) -> DataFrame:
    """Adds ``fare_bin`` = min(floor(fare / 10), 3); a missing fare takes 3 - pclass."""
    return df.withColumn("fare_bin", fixed_width_bin("fare", FARE_BIN_WIDTH, FARE_BINS, F.lit(3) - F.col("pclass")))


def survival_rates(spark: SparkSession, root: str) -> DataFrame:
    """Count, survivors and rate overall (sex null) and per sex, from one rollup."""
    return (_train(spark, root).rollup("sex")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sum("survived").cast("bigint").alias("survivors"))
            .withColumn("rate", (F.col("survivors") / F.col("n")).cast("double")))


def passenger_title_rates(spark: SparkSession, root: str) -> DataFrame:
    """Passengers and survival rate per title, the part of a name between its first comma and the next full stop."""
    title = strip_whitespace(F.regexp_extract("name", r"^[^,]*,([^.]*)\.", 1))
    titled = _train(spark, root).select(F.nullif(title, F.lit("")).alias("title"), "survived")
    return (titled.groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.sum("survived").alias("survivors"))
            .withColumn("rate", F.col("survivors") / F.col("n")))


def rate_cells(train: DataFrame) -> DataFrame:
    """Rows, survivors and mean survival per (sex, pclass, fare_bin) cell."""
    return (fare_bin(train).groupBy("sex", "pclass", "fare_bin")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sum("survived").cast("bigint").alias("survivors"),
                 F.avg("survived").alias("rate")))


def survival_rate_cube(spark: SparkSession, root: str) -> DataFrame:
    """Dense rate table: every sex x class x fare-bin combination, empty cells with rate 0.

    The domains are generated by exploding the distinct values of each
    categorical axis (bounded by the number of categories, not rows), and the
    observed cells are left-joined onto them.
    """
    train = _train(spark, root)
    domains = train.agg(F.collect_set("sex").alias("sexes"), F.collect_set("pclass").alias("classes"))
    grid = (domains.select(F.explode("sexes").alias("sex"), "classes")
            .select("sex", F.explode("classes").alias("pclass"))
            .select("sex", "pclass", F.explode(F.sequence(F.lit(0), F.lit(FARE_BINS - 1))).alias("fare_bin")))
    cells = rate_cells(train)
    return (grid.join(cells, ["sex", "pclass", "fare_bin"], "left")
            .select("sex", "pclass", "fare_bin",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("survivors", F.lit(0)).cast("bigint").alias("survivors"),
                    F.coalesce("rate", F.lit(0.0)).cast("double").alias("rate")))


def equal_depth_edges(df: DataFrame, col: str, k: int) -> DataFrame:
    """Lower edges of ``k`` equal-depth bins: sorted value at position (n div k) * i.

    Distinct values are counted and given running offsets; each wanted
    position is then matched to the value whose run covers it. No rows when
    there are fewer than ``k`` values.
    """
    values = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    runs = prefix_sum(values, [col], "_n", "_before")
    n = values.agg(F.sum("_n")).scalar()
    targets = (df.sparkSession.range(k).select(F.col("id").cast("int").alias("i"))
               .withColumn("_pos", F.floor(n / k) * F.col("i"))
               .filter(n >= k))
    cond = (targets["_pos"] >= runs["_before"]) & (targets["_pos"] < runs["_before"] + runs["_n"])
    # The k wanted positions are the broadcast side; the value runs stream past them.
    return runs.join(F.broadcast(targets), cond).select("i", F.col(col).cast("double").alias("edge"))


def fare_quantile_edges(spark: SparkSession, root: str) -> DataFrame:
    """Lower edges of four equal-depth fare bins of the training passengers."""
    return equal_depth_edges(_train(spark, root), "fare", 4)


def fare_quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Equal-depth fare bin (1..4) of every training passenger; null fare stays null."""
    train = _train(spark, root)
    edges = equal_depth_edges(train, "fare", 4).agg(F.sort_array(F.collect_list("edge"))).scalar()
    return train.select("passenger_id", assign_bin("fare", edges, max_edges=4).cast("int").alias("fare_bin"))


def gender_rule(sex_col: str = "sex"):
    """1 exactly when sex is 'female' (case-sensitive); blank and null give 0."""
    return F.coalesce((F.col(sex_col) == F.lit("female")).cast("int"), F.lit(0))


def gender_rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicts that exactly the female test passengers survive."""
    return _test(spark, root).select("passenger_id", gender_rule().alias("survived"))


def rate_rule(scored: DataFrame, train: DataFrame, inclusive: bool = False) -> DataFrame:
    """Adds ``rate_rule``: 1 when the row's training cell has a survival rate above 0.5.

    Unseen cells predict 0. The cell table is bounded by the category
    domains; adaptive execution broadcasts it once its real size is known.
    """
    cells = rate_cells(train).select("sex", "pclass", "fare_bin", "rate")
    passed = F.col("rate") >= 0.5 if inclusive else F.col("rate") > 0.5
    return (fare_bin(scored).join(cells, ["sex", "pclass", "fare_bin"], "left")
            .withColumn("rate_rule", F.coalesce(passed.cast("int"), F.lit(0))).drop("rate"))


def rate_model_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Survival predicted from the training rate of the passenger's (sex, class, fare bin) cell."""
    return rate_rule(_test(spark, root), _train(spark, root)).select(
        "passenger_id", F.col("rate_rule").alias("survived"))


def compare_passenger_rules(spark: SparkSession, root: str) -> DataFrame:
    """Gender rule beside rate rule per test passenger, with a disagreement flag."""
    scored = rate_rule(_test(spark, root), _train(spark, root))
    return scored.select("passenger_id", gender_rule().alias("gender_rule"), "rate_rule",
                         (gender_rule() != F.col("rate_rule")).alias("differs"))


def rule_training_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Training accuracy of the gender rule and of the rate rule fitted on the same rows."""
    train = _train(spark, root)
    scored = rate_rule(train, train)
    totals = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum((gender_rule() == F.col("survived")).cast("int")).cast("bigint").alias("gender"),
        F.sum((F.col("rate_rule") == F.col("survived")).cast("int")).cast("bigint").alias("rate"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.col("n").alias("n"), F.col(name).alias("correct"))
                      for name in ("gender", "rate")])
    return (totals.select(F.inline(rules))
            .withColumn("accuracy", (F.col("correct") / F.col("n")).cast("double"))
            .withColumn("error_rate", 1.0 - F.col("accuracy")))


def top_fares(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest training fares (ties by passenger id), ranked 1..k."""
    order = [F.col("fare").desc(), F.col("passenger_id").asc()]
    top = _train(spark, root).filter(F.col("fare").isNotNull()).orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "passenger_id", "fare")


def capped_fares(spark: SparkSession, root: str) -> DataFrame:
    """Training fares capped at the top bracket: 40 and above becomes 39."""
    return _train(spark, root).select("passenger_id", cap_values("fare", 40.0, 39.0).cast("double").alias("fare_capped"))


def clean_passengers(df: DataFrame) -> DataFrame:
    """Blank strings and NaN doubles become null; everything else is copied."""
    cols = []
    for c, t in df.dtypes:
        if t == "string":
            cols.append(blank_to_null(c).alias(c))
        elif t == "double":
            cols.append(nan_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


INGESTED_COLUMNS = ["passenger_id", "set", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
                    "ticket", "fare", "cabin", "embarked"]


def combine_passengers(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and test passengers in one table, every missing value null."""
    train = clean_passengers(train).withColumn("set", F.lit("train"))
    test = clean_passengers(test).withColumn("set", F.lit("test")).withColumn("survived", F.lit(None).cast("int"))
    return train.select(*INGESTED_COLUMNS).unionByName(test.select(*INGESTED_COLUMNS))


def ingest_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Training and test passengers in one typed table, every missing value null."""
    return combine_passengers(_train(spark, root), _test(spark, root))


def passengers_from_csv(spark: SparkSession, train: str, test: str, quarantine: str) -> DataFrame:
    """The combined passenger table from CSV files; bad records go to ``quarantine`` with a reason, and nowhere else."""
    good = []
    for name, path in {"passengers_train": train, "passengers_test": test}.items():
        records = read_csv(spark, path, StructType.fromDDL(SCHEMAS[name]))
        records.where("reason IS NOT NULL").select("record", "reason").write.mode("overwrite").parquet(f"{quarantine}/{name}")
        good.append(records.where("reason IS NULL").drop("record", "reason"))
    return combine_passengers(*good)


def run_passenger_ingest(spark: SparkSession, root: str, path: str) -> None:
    """Writes the combined passenger table, one folder for each set."""
    write_passenger_table(ingest_passengers(spark, root), path)


def write_all_predictions(spark: SparkSession, root: str, path: str) -> None:
    """Writes the predictions of the gender rule, the rate table and the forest, one CSV folder with a header each."""
    for name, job in {"gender_rule": gender_rule_predictions, "rate_model": rate_model_predictions,
                      "forest": forest_predictions}.items():
        write_predictions(job(spark, root), "passenger_id", "survived", f"{path}/{name}")


def write_passenger_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy("set").parquet(path)


def sex_code() -> Column:
    return F.when(F.col("sex") == "female", 0).when(F.col("sex") == "male", 1)


def prepare_passengers(df: DataFrame, train_ports: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Model inputs from one passenger table, imputed with its own statistics or those of ``stats_from``.

    sex -> 0/1 (other values take the most frequent code), missing
    port -> the most frequent port, port -> position among the sorted
    training ports, missing age -> median, missing fare -> median of the
    same class. With ``stats_from`` a port without a code counts as missing,
    and a class without a median takes that of all fares.
    """
    stats = df if stats_from is None else stats_from
    coded = df.withColumn("sex_code", F.coalesce(sex_code(), column_mode(stats, sex_code())).cast("int"))
    ports = train_ports.select(F.col("embarked").alias("_port"), F.col("port_code"))
    if stats_from is not None:
        coded = coded.join(ports.select("_port"), F.col("embarked") == F.col("_port"), "left").withColumn("embarked", F.col("_port")).drop("_port")
    coded = coded.withColumn("embarked", F.coalesce("embarked", column_mode(stats, "embarked")))
    coded = coded.withColumn("age", F.coalesce("age", column_median(stats, "age")))
    coded = fill_group_median(coded, "fare", ["pclass"], stats)
    if stats_from is not None:
        coded = coded.withColumn("fare", F.coalesce("fare", column_median(stats, "fare")))
    return coded.join(ports, F.col("embarked") == F.col("_port"), "left").drop("_port")


def port_codes(train: DataFrame) -> DataFrame:
    """0-based codes of the sorted distinct non-null training ports (a handful of rows)."""
    ports = train.filter(F.col("embarked").isNotNull()).select("embarked").distinct()
    return ports.select("embarked", (F.row_number().over(Window.orderBy("embarked")) - 1).cast("int").alias("port_code"))


def impute_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Test passengers encoded and imputed as the forest needs them."""
    prepared = prepare_passengers(_test(spark, root), port_codes(_train(spark, root)))
    return prepared.select("passenger_id", "pclass", "sex_code", "age", "sibsp", "parch",
                           F.col("fare").cast("double"), "embarked", "port_code")


FOREST_FEATURES = ["pclass", "sex_code", "age", "sibsp", "parch", "fare", "port_code"]


def forest_rule(train: DataFrame, scored: DataFrame) -> DataFrame:
    """Adds ``forest_rule``: what 100 Gini trees of unlimited depth, grown from prepared passengers, predict for others."""
    return forest_scores(train, scored, FOREST_FEATURES, "survived").withColumn(
        "forest_rule", (F.col("score") > 0.5).cast("int")).drop("score")


def forest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Forest fitted on prepared training passengers, predicting each test passenger."""
    train_raw = _train(spark, root)
    ports = port_codes(train_raw)
    checkpoint_root(spark)
    train, test = prepare_passengers(train_raw, ports).checkpoint(), prepare_passengers(_test(spark, root), ports).checkpoint()
    return forest_rule(train, test).select("passenger_id", F.col("forest_rule").alias("survived"))


def cross_validate_rules(passengers: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Right predictions of the gender rule, the rate table and the forest on passengers they haven't seen.

    Passengers are dealt to folds in a seeded order. Each fold is predicted from the others, which also give the
    statistics that fill its gaps.
    """
    checkpoint_root(passengers.sparkSession)
    keyed = passengers.withColumn("_order", seeded_order_key("passenger_id", seed))
    place = with_row_index(keyed, ["_order", "passenger_id"], "_place", bucket=F.conv(F.substring("_order", 1, 4), 16, 10).cast("int"))
    dealt = place.withColumn("fold", F.col("_place") % folds).drop("_order", "_place").checkpoint()
    right = []
    for fold in range(folds):
        train, test = dealt.filter(F.col("fold") != fold), dealt.filter(F.col("fold") == fold)
        ready = prepare_passengers(dealt, port_codes(train), train).checkpoint()
        forest = forest_rule(ready.filter(F.col("fold") != fold), ready.filter(F.col("fold") == fold))
        predictions = {"gender": test.withColumn("guess", gender_rule()), "rate": rate_rule(test, train).withColumnRenamed("rate_rule", "guess"),
                       "forest": forest.withColumnRenamed("forest_rule", "guess")}
        right += [p.select(F.lit(rule).alias("rule"), (F.col("guess") == F.col("survived")).alias("right")) for rule, p in predictions.items()]
    return (reduce(DataFrame.unionByName, right).groupBy("rule").agg(F.count("*").alias("n"), F.count_if("right").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def passenger_rules_crossval(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the three ways to predict survival, each passenger predicted from two thirds of the others."""
    return cross_validate_rules(_train(spark, root))


# DuckDB SQL stating the exact results of the passenger queries.
SURVIVAL_RATES_SQL = """
SELECT sex, COUNT(*)::BIGINT AS n, SUM(survived)::BIGINT AS survivors, SUM(survived) / COUNT(*) AS rate
FROM passengers_train GROUP BY ROLLUP (sex)
"""

_FARE_BIN_SQL = "CASE WHEN fare IS NULL THEN 3 - pclass ELSE LEAST(FLOOR(fare / 10), 3) END::INTEGER"

SURVIVAL_RATE_CUBE_SQL = f"""
WITH cells AS (SELECT sex, pclass, {_FARE_BIN_SQL} AS fare_bin, COUNT(*) AS n, SUM(survived) AS survivors
               FROM passengers_train GROUP BY ALL),
grid AS (SELECT s.sex, c.pclass, b.fare_bin FROM (SELECT DISTINCT sex FROM passengers_train) s,
         (SELECT DISTINCT pclass FROM passengers_train) c, (SELECT range::INTEGER AS fare_bin FROM range(4)) b)
SELECT g.sex, g.pclass, g.fare_bin, COALESCE(n, 0)::BIGINT AS n, COALESCE(survivors, 0)::BIGINT AS survivors,
       COALESCE(survivors / n, 0.0) AS rate
FROM grid g LEFT JOIN cells c ON g.sex = c.sex AND g.pclass = c.pclass AND g.fare_bin = c.fare_bin
"""

FARE_QUANTILE_EDGES_SQL = """
WITH f AS (SELECT fare, row_number() OVER (ORDER BY fare) - 1 AS pos, COUNT(*) OVER () AS n
           FROM passengers_train WHERE fare IS NOT NULL)
SELECT (pos // (n // 4))::INTEGER AS i, fare AS edge FROM f WHERE n >= 4 AND pos % (n // 4) = 0 AND pos // (n // 4) < 4
"""

FARE_QUANTILE_BINS_SQL = f"""
WITH edges AS ({FARE_QUANTILE_EDGES_SQL})
SELECT passenger_id, CASE WHEN fare IS NULL THEN NULL
       ELSE (SELECT COUNT(*) FROM edges WHERE edge <= fare) END::INTEGER AS fare_bin
FROM passengers_train
"""

GENDER_RULE_PREDICTIONS_SQL = """
SELECT passenger_id, (CASE WHEN sex = 'female' THEN 1 ELSE 0 END)::INTEGER AS survived FROM passengers_test
"""

_RATE_RULE_SQL = f"""
WITH cells AS (SELECT sex, pclass, {_FARE_BIN_SQL} AS fare_bin, AVG(survived) AS rate
               FROM passengers_train GROUP BY ALL)
SELECT p.*, (CASE WHEN c.rate > 0.5 THEN 1 ELSE 0 END)::INTEGER AS rate_rule
FROM (SELECT *, {_FARE_BIN_SQL} AS fare_bin FROM {{scored}}) p
LEFT JOIN cells c ON p.sex = c.sex AND p.pclass = c.pclass AND p.fare_bin = c.fare_bin
"""

RATE_MODEL_PREDICTIONS_SQL = f"""
SELECT passenger_id, rate_rule AS survived FROM ({_RATE_RULE_SQL.format(scored='passengers_test')})
"""

COMPARE_PASSENGER_RULES_SQL = f"""
SELECT passenger_id, (CASE WHEN sex = 'female' THEN 1 ELSE 0 END)::INTEGER AS gender_rule, rate_rule,
       (CASE WHEN sex = 'female' THEN 1 ELSE 0 END) <> rate_rule AS differs
FROM ({_RATE_RULE_SQL.format(scored='passengers_test')})
"""

RULE_TRAINING_ACCURACY_SQL = f"""
WITH s AS ({_RATE_RULE_SQL.format(scored='passengers_train')}),
t AS (SELECT COUNT(*)::BIGINT AS n,
             SUM(CASE WHEN (CASE WHEN sex = 'female' THEN 1 ELSE 0 END) = survived THEN 1 ELSE 0 END)::BIGINT AS g,
             SUM(CASE WHEN rate_rule = survived THEN 1 ELSE 0 END)::BIGINT AS r FROM s)
SELECT 'gender' AS rule, n, g AS correct, g / n AS accuracy, 1 - g / n AS error_rate FROM t
UNION ALL SELECT 'rate', n, r, r / n, 1 - r / n FROM t
"""

TOP_FARES_SQL = """
SELECT (row_number() OVER (ORDER BY fare DESC, passenger_id))::INTEGER AS rank, passenger_id, fare
FROM passengers_train WHERE fare IS NOT NULL ORDER BY fare DESC, passenger_id LIMIT 10
"""

CAPPED_FARES_SQL = """
SELECT passenger_id, CASE WHEN fare >= 40 THEN 39.0 ELSE fare END AS fare_capped FROM passengers_train
"""

_BLANK = r"regexp_matches({c}, '^[\t\n\x0B\f\r\x1C-\x1F \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]*$')"


def _clean_sql(c: str, kind: str) -> str:
    if kind == "s":
        return f"CASE WHEN {_BLANK.format(c=c)} THEN NULL ELSE {c} END AS {c}"
    if kind == "d":
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    return c


_PASSENGER_KINDS = [("pclass", "i"), ("name", "s"), ("sex", "s"), ("age", "d"), ("sibsp", "i"), ("parch", "i"),
                    ("ticket", "s"), ("fare", "d"), ("cabin", "s"), ("embarked", "s")]
_CLEAN_COLS = ", ".join(_clean_sql(c, k) for c, k in _PASSENGER_KINDS)

INGEST_PASSENGERS_SQL = f"""
SELECT passenger_id, 'train' AS set, survived, {_CLEAN_COLS} FROM passengers_train
UNION ALL
SELECT passenger_id, 'test' AS set, NULL::INTEGER AS survived, {_CLEAN_COLS} FROM passengers_test
"""

IMPUTE_PASSENGERS_SQL = """
WITH t AS (SELECT *, CASE WHEN sex = 'female' THEN 0 WHEN sex = 'male' THEN 1 END AS sc FROM passengers_test),
sex_mode AS (SELECT sc FROM t WHERE sc IS NOT NULL GROUP BY sc ORDER BY COUNT(*) DESC, sc LIMIT 1),
port_mode AS (SELECT embarked FROM t WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY COUNT(*) DESC, embarked LIMIT 1),
age_med AS (SELECT median(age) AS m FROM t),
fare_med AS (SELECT pclass, median(fare) AS m FROM t GROUP BY pclass),
ports AS (SELECT embarked, (row_number() OVER (ORDER BY embarked) - 1)::INTEGER AS port_code
          FROM (SELECT DISTINCT embarked FROM passengers_train WHERE embarked IS NOT NULL)),
filled AS (SELECT t.passenger_id, t.pclass, COALESCE(t.sc, (SELECT sc FROM sex_mode))::INTEGER AS sex_code,
                  COALESCE(t.age, (SELECT m FROM age_med)) AS age, t.sibsp, t.parch,
                  COALESCE(t.fare, f.m) AS fare, COALESCE(t.embarked, (SELECT embarked FROM port_mode)) AS embarked
           FROM t LEFT JOIN fare_med f ON t.pclass = f.pclass)
SELECT filled.*, ports.port_code FROM filled LEFT JOIN ports ON filled.embarked = ports.embarked
"""
