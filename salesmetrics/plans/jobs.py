"""Runnable jobs: one function per report or task, taking (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``. Each job
reads what it needs, runs the library function on the whole table and returns
the result DataFrame (lazily, where the job does not write).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.operators import (
    aggregates,
    audit,
    change,
    cube,
    demand,
    drift,
    features,
    models,
    profile,
    projections,
    ranking,
    reports,
    scoring,
    timeseries,
)
from salesmetrics.plans import dashboard, notebook
from salesmetrics.session import work_path
from salesmetrics.sources import cleaning, export, feed, generate, star_schema
from salesmetrics.sources.tables import read_sales, read_table, sql_source, table_path

# Cost ratio used when recomputing line prices (middle of the usual 0.55-0.75 range).
DEFAULT_COST_RATIO = "0.65"
# Category shown by the explorer job.
EXPLORER_CATEGORY = "Phones"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales(spark, data_dir)


def _raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(feed.FEED_SCHEMA).parquet(table_path(data_dir, "sales_feed"))


# ---------------------------------------------------------------- reports and totals


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: number of lines, unrounded revenue and profit totals."""
    return aggregates.kpi_totals(_sales(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines, revenue and profit, mean revenue per line and mean margin."""
    return aggregates.executive_summary(_sales(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue and profit per region, highest revenue first."""
    return aggregates.region_totals(_sales(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue, profit and mean margin per region, highest revenue first."""
    return aggregates.region_summary(_sales(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and profit per calendar year-month (NULL for bad dates)."""
    return aggregates.monthly_summary(_sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and count of order ids per year-month with a valid date."""
    return aggregates.monthly_trend(_sales(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and profit per category, highest revenue first."""
    return aggregates.category_summary(_sales(spark, data_dir))


def channel_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and profit per (sales channel, payment method) pair."""
    return aggregates.channel_payment_summary(_sales(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and profit per (city, region) pair as stored."""
    return aggregates.city_summary(_sales(spark, data_dir))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue per (city, region), lines missing either dropped."""
    return aggregates.city_revenue(_sales(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue per product name, lowest first."""
    return aggregates.product_revenue(_sales(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and its percent of all categorised revenue."""
    return aggregates.category_share(_sales(spark, data_dir))


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sales channel and its percent of all revenue with a channel."""
    return aggregates.channel_share(_sales(spark, data_dir))


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per non-null payment method, most used first."""
    return aggregates.payment_counts(_sales(spark, data_dir))


def quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and order-id count per stored quarter label."""
    return aggregates.quarterly_performance(_sales(spark, data_dir))


def margin_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean margin per product (rows) and quarter Q1..Q4 (columns)."""
    return aggregates.margin_pivot(_sales(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category values, NULL included, in ascending order."""
    return aggregates.distinct_categories(_sales(spark, data_dir))


# ---------------------------------------------------------------- rankings


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k (product, brand, category) groups with the highest revenue."""
    return ranking.top_products(_sales(spark, data_dir), k=20)


def recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most recent lines (by parsed date) with their main columns."""
    return ranking.recent_sales(_sales(spark, data_dir), k=500)


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k non-null brands with the highest unrounded revenue."""
    return ranking.top_brands(_sales(spark, data_dir), k=10)


def best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product with the most revenue over all its brands, with its top brand."""
    return ranking.best_product(_sales(spark, data_dir))


def best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year-month with the most revenue, ties to the earlier month."""
    return ranking.best_month(_sales(spark, data_dir))


def dimension_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dimension, the non-null value with the most revenue."""
    return ranking.dimension_leaders(_sales(spark, data_dir))


def most_frequent_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-null category with the most lines, ties to the smaller text."""
    return ranking.most_frequent_category(_sales(spark, data_dir))


# ---------------------------------------------------------------- row derivations


def derive_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling price, revenue, unit cost, cost, profit and margin from list prices."""
    return projections.derive_pricing(_sales(spark, data_dir), DEFAULT_COST_RATIO)


def derive_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month name, quarter label and festival flag from each line's date."""
    return projections.derive_calendar(_sales(spark, data_dir))


def seasonal_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity scaled by the month's demand factor, floored, never below one."""
    return projections.seasonal_quantity(_sales(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's date text as a calendar date."""
    return projections.parse_dates(_sales(spark, data_dir))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen modelling columns (date parsed), lines with none missing."""
    return projections.complete_cases(_sales(spark, data_dir))


def explore_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ``limit`` lines of one category, most recent first, with a rank."""
    return projections.explore_category(_sales(spark, data_dir), EXPLORER_CATEGORY, limit=100)


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the region of each line's city and the category of its product."""
    return projections.enrich_lookup(
        _sales(spark, data_dir),
        read_table(spark, data_dir, "city_regions"),
        read_table(spark, data_dir, "product_catalog"),
    )


# ---------------------------------------------------------------- time series


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly revenue by month end, empty months as 0, ordinal from 1."""
    return timeseries.monthly_series(_sales(spark, data_dir))


def monthly_series_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly series for every region, each over its own span."""
    return timeseries.monthly_series_by_region(_sales(spark, data_dir))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line over the gap-free series, extended ``horizon`` months."""
    return timeseries.trend_forecast(_sales(spark, data_dir), horizon=3, band=0.10)


def trend_forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month straight-line forecast for every category at once."""
    return timeseries.trend_forecast_by_category(_sales(spark, data_dir), horizon=3, band=0.10)


def run_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's revenue as the mean of the monthly sums of months with lines."""
    return timeseries.run_rate_forecast(_sales(spark, data_dir))


def monthly_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series month against the series mean: difference and status."""
    return timeseries.monthly_satisfaction(_sales(spark, data_dir))


def monthly_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year-month with lines, labelled against a fixed monthly target."""
    return timeseries.monthly_target_status(_sales(spark, data_dir), timeseries.DEFAULT_MONTHLY_TARGET)


def forecast_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual months of the series followed by the forecast months, with labels."""
    return timeseries.forecast_chart_data(_sales(spark, data_dir), horizon=3, band=0.10)


def monthly_target_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of each region against the region's own target."""
    return timeseries.monthly_target_status_by_region(_sales(spark, data_dir), read_table(spark, data_dir, "region_targets"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far both revenue forecasts were off in past months, per category and months ahead."""
    return timeseries.forecast_backtest(_sales(spark, data_dir))


# ---------------------------------------------------------------- profiling


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, columns, valid date range, totals, mean margin, return rate."""
    return profile.dataset_overview(_sales(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: position, type name, nullability and NULL count (one scan)."""
    return profile.column_profile(_sales(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, sample stddev, min, quartiles and max per numeric column."""
    return profile.describe_columns(_sales(spark, data_dir))


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_columns, with quartiles from a mergeable quantile sketch."""
    return profile.describe_columns_approx(_sales(spark, data_dir))


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks and fail if any check fails; return the check rows."""
    return profile.assert_valid(profile.validate_sales(_sales(spark, data_dir)))


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One closing row: crore totals, orders, means, return rate and the leaders."""
    return profile.annual_summary(_sales(spark, data_dir))


# ---------------------------------------------------------------- features


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return projections.complete_cases(_sales(spark, data_dir))


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Monday 0), day, month, ISO week, weekend and flags per line."""
    return features.date_features(_complete(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label-code dictionary of the categorical modelling columns."""
    return features.label_encode(_complete(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot slot layout of the categorical modelling columns."""
    return features.one_hot_encode(_complete(spark, data_dir))


def notebook_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """18 ordered features per complete line (ten numeric, eight label codes)."""
    return features.notebook_feature_matrix(_complete(spark, data_dir))


def app_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven numeric features then one 0/1 per one-hot slot."""
    matrix, _, _ = features.app_feature_matrix(_complete(spark, data_dir))
    return matrix


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each row ``train`` or ``test`` by a seeded hash of its own values."""
    return features.train_test_split(notebook_feature_matrix(spark, data_dir), test_size=0.2, seed=42)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each slot by the train rows' mean and population std, both sides."""
    return features.standardize(features.materialize(train_test_split(spark, data_dir)))


# ---------------------------------------------------------------- models




def _fitted_models(spark: SparkSession, data_dir: str, names: list[str]) -> models.ModelComparison:
    return models.fit_models(standardize(spark, data_dir), names, features.NOTEBOOK_FEATURES)


def _single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _fitted_models(spark, data_dir, [name]).predictions[name]


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares revenue model on the standardized training rows; actual and predicted for each held-out row."""
    return _single_model(spark, data_dir, "linear_regression")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded bootstrapped forest of 100 regression trees; actual and predicted for each held-out row."""
    return _single_model(spark, data_dir, "random_forest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient boosting, 100 rounds of depth-3 trees at rate 0.1; actual and predicted for each held-out row."""
    return _single_model(spark, data_dir, "gradient_boosting")


def deep_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient boosting, 100 rounds of depth-6 trees at rate 0.3; actual and predicted for each held-out row."""
    return _single_model(spark, data_dir, "deep_boosting")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (model, test row): actual, predicted and residual."""
    return models.actual_vs_predicted(_fitted_models(spark, data_dir, models.MODEL_ORDER))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R2 per model with best-model flags (ties to the first listed)."""
    return models.compare_models(_fitted_models(spark, data_dir, models.MODEL_ORDER))


def ensemble_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top k features by importance averaged over the tree models."""
    return models.ensemble_importance(_fitted_models(spark, data_dir, models.TREE_MODELS), k=12)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue scored against the undiscounted price times quantity."""
    rows = _complete(spark, data_dir).select(
        F.col("revenue").alias("label"), (F.col("unit_price") * F.col("quantity")).alias("prediction")
    )
    return models.regression_metrics(rows, "label", "prediction")


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features that weigh most in two tree models of the revenue."""
    matrix, names, sources = features.app_feature_matrix(_complete(spark, data_dir))
    return models.revenue_drivers(features.materialize(matrix), names, sources, k=12, min_rows=50)


# ---------------------------------------------------------------- sources and sinks


def load_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export lines into a new sales table (and quarantine)."""
    out = work_path(spark, "load_sales_feed")
    return feed.load_sales_feed(_raw_feed(spark, data_dir), f"{out}/sales_table", f"{out}/quarantine")


def score_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a revenue model on the sales table, then score every loaded export line with it."""
    out = work_path(spark, "score_sales_feed")
    scoring.save_revenue_model(_complete(spark, data_dir), f"{out}/model")
    lines = feed.load_sales_feed(_raw_feed(spark, data_dir), f"{out}/sales_table", f"{out}/quarantine")
    return scoring.score_lines(lines, f"{out}/model", feed.LINE_KEYS)


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales table as facts and three dimensions; name and rows of each table."""
    return star_schema.publish_star_schema(_sales(spark, data_dir), work_path(spark, "star_schema"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table with repaired dates, catalogue names and no repeated lines."""
    catalog, cities = (read_table(spark, data_dir, t) for t in ("product_catalog", "city_regions"))
    return cleaning.clean_sales(_sales(spark, data_dir), catalog, cities, work_path(spark, "clean_sales"))


def audit_sales_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines checked against each pricing, calendar and lookup rule, and how many break it."""
    catalog, cities = (read_table(spark, data_dir, t) for t in ("product_catalog", "city_regions"))
    return audit.audit_sales_rules(_sales(spark, data_dir), catalog, cities, work_path(spark, "audit_sales_rules"))


def compare_new_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the new export lines is from the stored table, before they are loaded."""
    return drift.compare_lines(_sales(spark, data_dir), feed.loadable_lines(_raw_feed(spark, data_dir)))


def publish_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary that answers the dashboard's panels under any filters."""
    return cube.publish_dashboard_cube(_sales(spark, data_dir), f"{work_path(spark, 'dashboard_cube')}/cube")


def generate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 5000 seeded lines from the catalog and cities, as headed CSV."""
    out = work_path(spark, "generate_sales")
    return generate.generate_to_csv(
        spark,
        read_table(spark, data_dir, "product_catalog"),
        read_table(spark, data_dir, "city_regions"),
        f"{out}/sales_csv",
        n=5000,
        seed=42,
        start="2024-01-01",
        days=365,
    )


def export_report_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every package output under ``out_dir`` and return the manifest."""
    return export.export_report_package(_sales(spark, data_dir), work_path(spark, "report_package"))


def create_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three report views over ``source`` where absent; list them."""
    source = sql_source(spark, table_path(data_dir, "sales_data"))
    return export.create_report_views(spark, source)


# ---------------------------------------------------------------- printed reports


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells as shortened text with page, page count and line on the page."""
    return reports.report_pages(ranking.recent_sales(_sales(spark, data_dir), k=500))


def paged_report_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, rows and columns of each dataset of the printed report package."""
    datasets = export.report_datasets(_sales(spark, data_dir))
    titles = {n: export.title_of(n) for n in datasets}
    return reports.page_plan(spark, datasets, titles)


# ---------------------------------------------------------------- dashboard and notebook


def quick_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: top product with its top brand, best month, next-month run rate."""
    return dashboard.quick_insights(_sales(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every panel from one read; one row per panel with its size."""
    return dashboard.dashboard_refresh(
        _sales(spark, data_dir), EXPLORER_CATEGORY, drivers=revenue_drivers(spark, data_dir)
    )


def notebook_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the notebook pipeline; one (step, rows, headline) row per step."""
    return notebook.notebook_analysis(
        spark,
        read_table(spark, data_dir, "product_catalog"),
        read_table(spark, data_dir, "city_regions"),
        work_path(spark, "notebook_analysis"),
    )


# A caller's parameterised question over the sales table: revenue by region
# for one category, values bound as parameters.
SQL_SCAN_QUERY = """
SELECT region, count(*) AS orders, CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM sales_data
WHERE category = :category AND revenue >= :min_revenue
GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region
"""
# The same question in DuckDB, with the values written in.
SQL_SCAN_SQL = """
SELECT region, count(*) AS orders, CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM sales_data
WHERE category = 'Phones' AND revenue >= 0
GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region
"""


def sql_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run caller SQL over the sales table registered as ``view``."""
    return dashboard.run_sql(
        spark, _sales(spark, data_dir), SQL_SCAN_QUERY, {"category": EXPLORER_CATEGORY, "min_revenue": 0}
    )


# ---------------------------------------------------------------- further breakdowns


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, returned lines and return rate (percent, 2 decimals) per product."""
    return aggregates.return_rates(_sales(spark, data_dir))


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each brand within its category and its percent of the category."""
    return aggregates.brand_share_by_category(_sales(spark, data_dir))


def trend_forecast_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month straight-line forecast for every region at once."""
    return timeseries.trend_forecast_by_region(_sales(spark, data_dir), horizon=3, band=0.10)


def monthly_satisfaction_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's months against that region's own mean: difference and status."""
    return timeseries.monthly_satisfaction_by_region(_sales(spark, data_dir))


def monthly_series_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly series for every sales channel, each over its own span."""
    return timeseries.monthly_series_by_channel(_sales(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue, profit and mean margin per customer segment, highest revenue first."""
    return aggregates.segment_summary(_sales(spark, data_dir))


def discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue, profit and mean margin per discount percent, lowest discount first."""
    return aggregates.discount_summary(_sales(spark, data_dir))


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's monthly revenue change against the year before, by volume, list price and discount."""
    return change.explain_revenue_change(_sales(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product that every region will need in the next three months."""
    return demand.demand_forecast(_sales(spark, data_dir))


def feed_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export lines, then count quarantined lines per file and failing column."""
    out = work_path(spark, "feed_quarantine_report")
    feed.load_sales_feed(_raw_feed(spark, data_dir), f"{out}/sales_table", f"{out}/quarantine")
    return feed.quarantine_report(feed.read_quarantine(spark, f"{out}/quarantine"))
