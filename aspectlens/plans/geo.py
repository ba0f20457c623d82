"""Competitor, neighbour and cluster queries over the cohort and scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectlens.operators import cohort as cohort_ops
from aspectlens.operators import competition, geo
from aspectlens.plans.relational import business_scorecard
from aspectlens.session import checkpointed
from aspectlens.sources.tables import Tables


def nearby_business_counts(spark: SparkSession, data_dir: str, degrees: float = 0.05) -> DataFrame:
    """Per located cohort business: other cohort businesses within the box."""
    t = Tables(spark, data_dir)
    return geo.nearby_counts(cohort_ops.select_cohort(t.business), degrees)


def nearest_cohort_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per cohort business: its ``k`` closest other cohort businesses."""
    t = Tables(spark, data_dir)
    pts = geo.located(cohort_ops.select_cohort(t.business)).where(
        ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return geo.nearest_neighbours(pts, k=k)


def similar_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scorecard business: differently named scorecard businesses sharing a
    specific category, anywhere in the cohort."""
    return geo.similar_counts(business_scorecard(spark, data_dir).transform(checkpointed))


def competitor_report(spark: SparkSession, data_dir: str, degrees: float = 0.05) -> DataFrame:
    """Per scorecard business: nearby, differently named businesses sharing a
    specific category, as map points."""
    return geo.competitor_pairs(business_scorecard(spark, data_dir).transform(checkpointed), degrees)


def shared_category_competitors(spark: SparkSession, data_dir: str, degrees: float = 0.05) -> DataFrame:
    """Per scorecard business: nearby, differently named businesses sharing any specific category."""
    return geo.overlap_pairs(business_scorecard(spark, data_dir).transform(checkpointed), degrees)


def competitor_sentiment_gap(spark: SparkSession, data_dir: str, degrees: float = 0.05) -> DataFrame:
    """Per scorecard business with competitors: its sentiment and positive
    shares against its competitors' in the box, and the gaps."""
    card = business_scorecard(spark, data_dir).transform(checkpointed)
    return competition.sentiment_gap(card, geo.competitor_pairs(card, degrees))


def competitor_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scorecard business with competitors: a GeoJSON FeatureCollection."""
    return geo.competitor_geojson(competitor_report(spark, data_dir))


def business_geo_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Up to ``k`` geographic clusters of the located cohort (a Lloyd fixed point)."""
    t = Tables(spark, data_dir)
    pts = geo.located(cohort_ops.select_cohort(t.business)).where(
        (F.col("latitude") != 0) & (F.col("longitude") != 0))
    return geo.geo_clusters(pts, k=k)
