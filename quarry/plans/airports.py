"""Jobs over the raw airport file (``airport_lines``: one row per line, comma-separated fields,
double-quoted text). Fields: airport number, name, city, country, IATA, ICAO, latitude,
longitude, altitude, UTC offset, DST letter, time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.operators.relational import latest_per_key
from quarry.operators.sphere import nearest_places, places_within_reach
from quarry.plans.report import preview
from quarry.session import fresh_tag, work_path
from quarry.sources.tables import load_table

AIRPORT_FIELDS = 12
# 1-based positions among the 12 fields.
COUNTRY_FIELD, LATITUDE_FIELD, LONGITUDE_FIELD = 4, 7, 8
# The longest leg of a small aircraft.
LEG_KM = 500.0


def airport_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive split: delete double quotes, split at every comma: line_id, field_index, field."""
    lines = load_table(spark, tables_dir, "airport_lines")
    fields = text.strip_and_split_fields(lines, "value", "line_id")
    preview(lines.select("line_id", F.split(F.replace("value", F.lit('"'), F.lit("")), ",", -1)
                         .alias("fields")), 2, "split lines")
    return fields.select(F.col("line_id"), F.col("field_index").cast("int"), "field")


def classify_airport_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as CSV and add ``reason`` (null for a valid line).

    A line is valid with exactly 12 fields whose first is an integer airport number.
    """
    parsed = text.parse_csv_fields(lines, AIRPORT_FIELDS, "value")
    first = F.col("fields")[0]
    reason = (F.when(F.trim(F.regexp_replace("value", r"\r\z", "")) == "", F.lit("blank line"))
              .when(F.col("n_fields") != AIRPORT_FIELDS,
                    F.concat(F.lit("expected 12 fields, found "), F.col("n_fields").cast("string")))
              .when(~first.rlike(r"^[+-]?[0-9]+$"), F.lit("airport number is not an integer")))
    return parsed.withColumn("reason", reason)


def airport_country_counts(spark: SparkSession, tables_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Valid lines and distinct airports per country: country, n_lines, n_airports.

    Invalid lines go with line_id and reason to a Parquet quarantine folder (by default a new
    folder under the shared work folder).
    """
    classified = classify_airport_lines(load_table(spark, tables_dir, "airport_lines"))
    path = quarantine_path or work_path(spark, "airport_quarantine", fresh_tag())
    (classified.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
     .write.mode("overwrite").parquet(path))
    valid = classified.where(F.col("reason").isNull()).select(
        F.col("fields")[COUNTRY_FIELD - 1].alias("country"),
        # Numbers may have any length; without sign and leading zeros, equal ones are equal texts.
        F.regexp_replace(F.col("fields")[0], r"^\+?0*(?=[0-9])", "").alias("airport_no"))
    return valid.groupBy("country").agg(F.count(F.lit(1)).alias("n_lines"),
                                        F.count_distinct("airport_no").alias("n_airports"))


def airport_places(lines: DataFrame) -> DataFrame:
    """Airports with a usable place: airport_number, latitude and longitude in degrees.

    The number must fit 64 bits, and both coordinates must be decimal numbers within their ranges. Of
    several lines with one number, the one with the smallest line_id counts.
    """
    field = lambda n: F.col("fields")[n - 1]
    degrees = lambda n: F.when(field(n).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"),
                               field(n).try_cast("double"))
    valid = (classify_airport_lines(lines).where(F.col("reason").isNull())
             .select("line_id", field(1).try_cast("bigint").alias("airport_number"),
                     degrees(LATITUDE_FIELD).alias("latitude"), degrees(LONGITUDE_FIELD).alias("longitude"))
             .where("airport_number is not null and abs(latitude) <= 90 and abs(longitude) <= 180"))
    return latest_per_key(valid, ["airport_number"], [-F.col("line_id")]).drop("line_id")


def airport_nearest_neighbour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's first choice for a diversion: airport_number, nearest_number, distance_km.

    Airports at the same place are 0 km apart. A sole airport has null in both.
    """
    places = airport_places(load_table(spark, tables_dir, "airport_lines"))
    return (nearest_places(places, "airport_number", "latitude", "longitude")
            .withColumnRenamed("nearest", "nearest_number"))


def airport_hop_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports that a small aircraft can reach from one another in short legs, to plan ferry flights:
    airport_number, group_number (the smallest number in its group) and n_airports of the group."""
    places = airport_places(load_table(spark, tables_dir, "airport_lines"))
    return (places_within_reach(places, "airport_number", "latitude", "longitude", LEG_KM)
            .withColumnsRenamed({"group": "group_number", "n_places": "n_airports"}))


# Reference SQL (DuckDB) of the naive field split.

AIRPORT_FIELDS_SQL = """
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS field_index, unnest(f) AS field
FROM (SELECT line_id, string_split(replace(value, '"', ''), ',') AS f FROM airport_lines)
"""
