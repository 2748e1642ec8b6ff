"""Housing markets: connected components of counties that share a rent area or metro."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.operators.components import connected_components
from homereach.operators.joins import skew_join
from homereach.sources.cleaning import load_homes_and_rents, match_counties
from homereach.workspace import materialize


def find_markets(homes: DataFrame, rents: DataFrame) -> DataFrame:
    """Label each county in ``rents`` with its market's lowest FIPS code and county count."""
    metros = match_counties(homes.select("state", "county", "metro").distinct(), rents)
    memberships = materialize(
        rents.select(
            "fips", F.lit("area").alias("kind"), F.col("hud_area_name").alias("name")
        )
        .union(metros.select("fips", F.lit("metro"), "metro"))
        .distinct()
    ).dropna(subset=["fips"])

    # Linking each member to one hub gives the same connectivity as building all pairwise edges.
    hubs = memberships.groupBy("kind", "name").agg(F.min("fips").alias("other"))
    edges = skew_join(memberships, hubs, ["kind", "name"]).withColumnRenamed(
        "fips", "node"
    )
    components = connected_components(edges).withColumnRenamed("node", "fips")

    counties = materialize(
        memberships.select("fips")
        .distinct()
        .join(components, "fips", "left")
        .withColumn("component", F.coalesce("component", "fips"))
    )
    markets = counties.groupBy("component").agg(
        F.min("fips").alias("region_fips"), F.count("*").alias("region_counties")
    )
    return skew_join(counties, markets, ["component"]).drop("component")


def market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every county in the current rent source to a housing market."""
    return find_markets(*load_homes_and_rents(spark, data_dir))
