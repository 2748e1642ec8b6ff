"""Previews of the cleaned sources, before they are normalized into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homereach.operators.joins import union_all
from homereach.operators.ordering import top_n_rows
from homereach.quality.audit import PREVIEW_ROWS
from homereach.sources.cleaning import clean_home_values, clean_rents
from homereach.sources.deliveries import HOME_VALUES, RENTS
from homereach.workspace import materialize_all


def preview(df: DataFrame) -> DataFrame:
    """Return the first few rows, sorted by all columns left to right, with their ``position``."""
    return top_n_rows(df, list(map(F.asc_nulls_last, df.columns)), PREVIEW_ROWS)


def preview_cleaned_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows each of cleaned home values and rents, with their cleaned row counts."""
    cleaned = materialize_all(
        [clean_home_values(spark, data_dir), clean_rents(spark, data_dir)]
    )
    return union_all(
        preview(df).select(
            F.lit(name).alias("source_name"),
            F.col("position").cast("int"),
            df.agg(F.count("*")).scalar().alias("cleaned_rows"),
            *df.columns,
        )
        for name, df in zip((HOME_VALUES, RENTS), cleaned)
    )
