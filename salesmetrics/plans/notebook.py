"""The notebook analysis run end to end, on generated lines.

Generate -> profile and explore -> compare models -> forecast -> summarise.
Each step is its own Spark job over the generated table (written once as
CSV and read back), and the run returns one row per step with the size of
its result and a headline figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators import aggregates, features, models, profile, projections, ranking, timeseries
from salesmetrics.sources.generate import generate_to_csv


def notebook_analysis(
    spark: SparkSession, catalog: DataFrame, cities: DataFrame, work_dir: str, n: int = 5000, seed: int = 42
) -> DataFrame:
    """Run the notebook pipeline; one (step, rows, headline) row per step."""
    lines = generate_to_csv(spark, catalog, cities, f"{work_dir}/generated_csv", n=n, seed=seed)
    sales = lines.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    steps: list[tuple[str, DataFrame, str | None]] = [
        ("dataset_overview", profile.dataset_overview(sales), "total_revenue"),
        ("describe_columns", profile.describe_columns(sales), None),
        ("monthly_trend", aggregates.monthly_trend(sales), None),
        ("product_revenue", aggregates.product_revenue(sales), None),
        ("category_share", aggregates.category_share(sales), None),
        ("top_brands", ranking.top_brands(sales), None),
        ("city_revenue", aggregates.city_revenue(sales), None),
        ("quarterly_performance", aggregates.quarterly_performance(sales), None),
        ("channel_share", aggregates.channel_share(sales), None),
        ("payment_counts", aggregates.payment_counts(sales), None),
        ("margin_pivot", aggregates.margin_pivot(sales), None),
    ]
    split = features.train_test_split(features.notebook_feature_matrix(projections.complete_cases(sales)))
    comparison = models.fit_models(
        features.standardize(features.materialize(split)), models.MODEL_ORDER, features.NOTEBOOK_FEATURES
    )
    compared = models.compare_models(comparison)
    steps += [
        ("compare_models", compared, None),
        ("ensemble_importance", models.ensemble_importance(comparison), None),
        ("trend_forecast", timeseries.trend_forecast(sales), None),
        ("monthly_satisfaction", timeseries.monthly_satisfaction(sales), None),
        ("annual_summary", profile.annual_summary(sales), "revenue_crore"),
    ]
    rows = []
    for i, (name, result, headline) in enumerate(steps):
        collected = result.collect() if result.columns else []
        value = None
        if headline and collected:
            value = collected[0][headline]
        if name == "compare_models":
            best = [r["model"] for r in collected if r["best_r2"]]
            rows.append((i, name, len(collected), best[0] if best else None))
            continue
        rows.append((i, name, len(collected), None if value is None else str(value)))
    comparison.release()
    return spark.createDataFrame(rows, "position int, step string, rows long, headline string").orderBy("position")
