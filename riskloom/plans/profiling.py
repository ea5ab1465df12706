"""Profiling jobs for portfolio composition and default rates."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import DEMOGRAPHICS, NUMERIC_FEATURES
from riskloom.operators import portfolio, quality
from riskloom.plans.inputs import book, load_labelled_book, load_repartitioned_book


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts by latest repayment status and by each demographic."""
    return quality.value_counts(book(spark, data_dir), ["pay_status_1"], DEMOGRAPHICS)


def derived_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the behaviour features with exact means, medians, mode and severe delay rate."""
    return quality.summarise_behaviour(book(spark, data_dir))


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric features in one pass, with approximate distinct counts and percentiles."""
    return quality.compute_approx_profile(
        load_repartitioned_book(spark, data_dir), NUMERIC_FEATURES
    )


def feature_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of credit limit, age, payments and utilization by class."""
    return portfolio.compute_class_densities(load_labelled_book(spark, data_dir))


def default_rate_by_status_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default rate for each repayment status in each of the six months."""
    return portfolio.compute_rates_by_status_month(load_labelled_book(spark, data_dir))


def default_rate_by_delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default rate by fixed bands of maximum payment delay."""
    return portfolio.compute_rates_by_band(load_labelled_book(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default rates and limits for every combination of demographics, with subtotals."""
    return portfolio.compute_rates_by_segment(load_labelled_book(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of six key features and the label."""
    return portfolio.compute_correlations(load_labelled_book(spark, data_dir))


def risk_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of accounts for plotting utilization against repayment ratio."""
    return portfolio.sample_risk_scatter(load_labelled_book(spark, data_dir))


def risk_boundary_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio-wide default rates on a grid of utilization and repayment ratio."""
    return portfolio.compute_risk_grid(load_labelled_book(spark, data_dir))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between repayment statuses."""
    return portfolio.compute_roll_rates(book(spark, data_dir))


def readable_repayment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account's repayment statuses and maximum delay band to readable labels."""
    return portfolio.label_repayment_history(book(spark, data_dir))
