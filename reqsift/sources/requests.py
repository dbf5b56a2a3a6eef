"""Read requests from any upstream job or gateway for feature extraction and signature matching."""

from pyspark.sql import DataFrame, SparkSession

from reqsift.operators.deliveries import latest_deliveries
from reqsift.sources.schemas import CLEANED
from reqsift.sources.tables import read_table


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``parsed_requests``, falling back to the latest deliveries in ``cleaned_requests``."""
    df = read_table(spark, data_dir, "parsed_requests")
    if "delivered_at" in df.columns:
        return latest_deliveries(df, "captured_at", *CLEANED.names)
    return df
