"""Readers for the Parquet tables the jobs consume, with their expected schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw log and model-study tables, as Spark DDL. Reads pass the schema so that a
# folder of many files is never sampled for inference.
SCHEMAS = {
    "pageviews": "dev_id STRING, stat_date STRING, stat_time STRING, post_id STRING, "
                 "post_type INT, stat_view INT, stat_click INT",
    "reactions": "dev_id STRING, post_id STRING, praise INT, datetime STRING",
    "posts": "post_id STRING, title STRING, content STRING",
    "corpus": "line_no BIGINT, text STRING",
    "passengers_train": "passenger_id BIGINT, survived INT, pclass INT, name STRING, sex STRING, "
                        "age DOUBLE, sibsp INT, parch INT, ticket STRING, fare DOUBLE, "
                        "cabin STRING, embarked STRING",
    "passengers_test": "passenger_id BIGINT, pclass INT, name STRING, sex STRING, age DOUBLE, "
                       "sibsp INT, parch INT, ticket STRING, fare DOUBLE, cabin STRING, "
                       "embarked STRING",
    "applicants": "applicant_id BIGINT, target INT, age DOUBLE, credit_score DOUBLE, "
                  "area_classification STRING, branch_of_bank STRING, annual_income DOUBLE, "
                  "months_employed DOUBLE, months_at_address DOUBLE, n_credit_cards DOUBLE, "
                  "n_loans DOUBLE, loan_amount DOUBLE, loan_term_months DOUBLE, "
                  "revolving_utilization DOUBLE, debt_to_income DOUBLE, n_late_30_59 DOUBLE, "
                  "n_late_60_89 DOUBLE, n_late_90_plus DOUBLE, n_inquiries_6m DOUBLE, "
                  "savings_balance DOUBLE, home_owner DOUBLE",
    "ad_markets": "market_id BIGINT, tv DOUBLE, radio DOUBLE, newspaper DOUBLE, sales DOUBLE",
    "flowers": "flower_id BIGINT, sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, "
               "petal_width DOUBLE, species STRING",
    "districts": "district_id BIGINT, longitude DOUBLE, latitude DOUBLE, housing_median_age DOUBLE, "
                 "total_rooms DOUBLE, total_bedrooms DOUBLE, population DOUBLE, households DOUBLE, "
                 "median_income DOUBLE, median_house_value DOUBLE, ocean_proximity STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet`` (a file or a folder)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
