"""Jobs that extract request features and compare them across classes."""

from pyspark.sql import DataFrame, SparkSession

from reqsift.operators import feature_stats
from reqsift.operators.features import feature_matrix, with_decoded_payloads
from reqsift.plans import stages
from reqsift.sources.requests import read_requests
from reqsift.sources.results import ResultFolder
from reqsift.sources.schemas import FEATURE_GROUPS

_PAYLOAD_FLAGS = ("has_sqli", "has_xss", "has_traversal", "has_encoding", "is_empty")
REPORTED_FLAGS = (
    *(f"{prefix}_{flag}" for prefix in ("query", "body") for flag in _PAYLOAD_FLAGS),
    *FEATURE_GROUPS["method"],
    "cookie_has_sqli",
    "cookie_has_xss",
    "post_no_content_type",
    "get_with_body",
    "post_empty_body",
    "content_length_mismatch",
)


def percent_decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent-decode query strings and bodies once, returning the text used for attack flags."""
    decoded = with_decoded_payloads(read_requests(spark, data_dir))
    return decoded.select("request_id", "query_decoded", "body_decoded")


def url_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract length, punctuation, entropy and suspicious-pattern features from each URL."""
    return feature_matrix(read_requests(spark, data_dir), ["url"], after=())


def query_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract size, entropy and attack flags from each query string."""
    return feature_matrix(read_requests(spark, data_dir), ["query"], after=())


def body_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract size, entropy, punctuation features and attack flags from each request body."""
    return feature_matrix(read_requests(spark, data_dir), ["body"], after=())


def method_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request's HTTP method is GET, POST, PUT or a suspicious method."""
    return feature_matrix(read_requests(spark, data_dir), ["method"], after=())


def header_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cookie and header features, plus consistency flags for method, headers and body."""
    return feature_matrix(read_requests(spark, data_dir), ["header"], after=())


def build_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all 53 features for each request and write them to ``feature_matrix``.

    The same pass collects row counts per label for the report of the same name and validates that
    no feature is null.
    """
    requests = read_requests(spark, data_dir)
    return stages.store_feature_matrix(ResultFolder(spark, output_dir), requests)


def feature_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature for normal and attack traffic."""
    return feature_stats.means_by_class(feature_matrix(read_requests(spark, data_dir)))


def flag_totals_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with each attack, method and consistency flag set, overall and per class."""
    return feature_stats.flag_totals(
        feature_matrix(read_requests(spark, data_dir)), REPORTED_FLAGS
    )
