"""Reports on spend, prices and vendors."""

from pyspark.sql import DataFrame, SparkSession

from docledger.analytics import prices, spend, vendors
from docledger.queries import inputs


def top_vendors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vendors by spend for each month and currency."""
    return spend.get_top_vendors_by_month(inputs.load_vendor_spend(spark, data_dir))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend with subtotals by currency, buyer, year and vendor."""
    return spend.build_spend_rollup(inputs.load_documents(spark, data_dir))


def vendor_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's monthly spend with prior months."""
    return spend.compute_vendor_spend_trend(inputs.load_vendor_spend(spark, data_dir))


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vendors by spend and assign each an ABC class."""
    return spend.compute_vendor_concentration(inputs.load_vendor_spend(spark, data_dir))


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving documents increased each month's spend."""
    return spend.compute_spend_restatements(
        inputs.load_valid_documents(spark, data_dir)
    )


def spend_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the published spend comes from duplicate documents."""
    return spend.compute_spend_overstatement(
        inputs.load_valid_documents(spark, data_dir)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic sample of documents, weighted by amount."""
    return spend.select_audit_sample(inputs.load_documents(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of total amounts per document type and currency."""
    return spend.compute_amount_quantiles(inputs.load_valid_documents(spark, data_dir))


def unit_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit price history per vendor and item as validity periods."""
    return prices.build_unit_price_history(inputs.load_documents(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items priced far from the vendor's typical unit price."""
    return prices.find_unit_price_outliers(inputs.load_documents(spark, data_dir))


def tax_rate_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose tax rate differs from the vendor's typical rate."""
    return prices.find_tax_rate_deviations(inputs.load_documents(spark, data_dir))


def allocate_header_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate tax, shipping and discount across line items, exact to the cent."""
    return prices.allocate_header_charges(inputs.load_documents(spark, data_dir))


def frequent_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently purchased items."""
    return prices.find_frequent_line_items(inputs.load_documents(spark, data_dir))


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each vendor's name variants under a canonical name."""
    return vendors.cluster_vendor_names(inputs.load_headers(spark, data_dir))


def consolidated_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per vendor across name variants, excluding duplicate documents."""
    return vendors.consolidate_vendor_spend(inputs.load_documents(spark, data_dir))
