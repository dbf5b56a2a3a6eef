"""Jobs that split, scale and profile the training data for the detectors."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.functions.clock import period_filters
from reqsift.operators import feature_stats, forest, metrics, scaling, splitting
from reqsift.operators.features import feature_matrix
from reqsift.operators.splitting import DEFAULT_SEED, DEFAULT_HOLDOUT_FRACTION
from reqsift.plans.capture import LOAD_BOUNDARIES
from reqsift.sources.requests import read_requests
from reqsift.sources.results import ResultFolder
from reqsift.sources.schemas import FEATURES, PARSED_REQUESTS
from reqsift.sources.summaries import RunningSummary, compute_batch_fingerprints
from reqsift.sources.tables import read_table


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = DEFAULT_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each labelled request to 'train' or 'test', preserving the exact class ratio."""
    requests = read_requests(spark, data_dir).select("request_id", "label")
    return splitting.stratified(requests, test_share, seed)


def train_test_split_report(
    spark: SparkSession,
    data_dir: str,
    test_share: float = DEFAULT_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Report the actual row counts and class balance of the train and test splits."""
    return splitting.class_balance(
        stratified_split(spark, data_dir, test_share, seed), ("train", "test")
    )


def validation_split_report(
    spark: SparkSession,
    data_dir: str,
    share: float = DEFAULT_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a validation set from the training data and report each split's class balance."""
    vectors = read_table(spark, data_dir, "train_vectors")
    assigned_df = splitting.stratified(vectors, share, seed, held_out="validation")
    return splitting.class_balance(assigned_df, ("train", "validation"))


def prepare_train_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = DEFAULT_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build scaled train and test sets from labelled requests and return their union.

    The scaler is fitted on training rows only. Writes ``feature_matrix``, ``saved_scaler``,
    ``train_vectors`` and ``test_vectors``, so ``output_dir`` can be used as the ``data_dir`` of
    the detector jobs. Also writes the ``feature_names`` and ``splits`` reports.
    """
    results = ResultFolder(spark, output_dir)
    requests = metrics.filter_labelled(read_requests(spark, data_dir))
    features_df = results.write("feature_matrix", feature_matrix(requests))
    assigned_df = splitting.stratified(features_df, test_share, seed)
    splits = {
        name: splitting.select_split(assigned_df, name) for name in ("train", "test")
    }
    scaler = scaling.load(results.write("saved_scaler", scaling.fit(splits["train"])))
    scaled_dfs, split_counts = [], {}
    for name, split_df in splits.items():
        vectors, split_counts[name] = results.write_counting(
            f"{name}_vectors", scaling.apply(split_df, scaler), metrics.row_counts()
        )
        scaled_dfs.append(
            vectors.select("request_id", F.lit(name).alias("split"), *FEATURES, "label")
        )
    results.report("feature_names", FEATURES)
    results.report("splits", split_counts)
    return reduce(DataFrame.union, scaled_dfs)


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each feature's mean and scale on all requests and write them to ``saved_scaler``."""
    features_df = feature_matrix(read_requests(spark, data_dir))
    return ResultFolder(spark, output_dir).write(
        "saved_scaler", scaling.fit(features_df)
    )


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of new requests with the saved scaler, without refitting it."""
    scaler = scaling.load(read_table(spark, data_dir, "saved_scaler"))
    return scaling.apply(feature_matrix(read_requests(spark, data_dir)), scaler)


def incremental_scaler_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[str] = LOAD_BOUNDARIES,
    first_batch_no: int = 1,
) -> DataFrame:
    """Update the scaler incrementally, using only the stored ``moments`` and each new batch.

    The input is split into batches by capture time at ``boundaries``. Batches that were already
    processed are skipped, and the job fails if their rows have changed. Use ``first_batch_no`` to
    append new traffic to an earlier run. Returns a snapshot of the scaler after each batch.
    """
    requests = read_requests(spark, data_dir).select(PARSED_REQUESTS.names)
    features_df = feature_matrix(requests, before=["captured_at"])
    path = ResultFolder(spark, output_dir).path("moments")
    running_moments = RunningSummary(spark, path, scaling.merge_moments)
    batch_filters = period_filters("captured_at", boundaries)
    scalers = []
    batches = zip(
        batch_filters, compute_batch_fingerprints(requests, batch_filters), strict=True
    )
    for batch_no, (batch_filter, fingerprint) in enumerate(batches, first_batch_no):
        moments = running_moments.add(
            batch_no, scaling.moments(features_df.filter(batch_filter)), fingerprint
        )
        scaler = scaling.scaler_from_moments(moments).drop("position")
        scalers.append(scaler.select(F.lit(batch_no).alias("batch_no"), "*"))
    return reduce(DataFrame.union, scalers)


def feature_variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of each training feature and flag constant features."""
    return feature_stats.feature_variances(read_table(spark, data_dir, "train_vectors"))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance normal and attack rows during training."""
    return forest.class_weights(read_table(spark, data_dir, "train_vectors"))


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC to shortlist candidates for new rules."""
    return feature_stats.feature_roc_auc(read_table(spark, data_dir, "train_vectors"))


def traffic_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training traffic and the newer test traffic."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("train_vectors", "test_vectors")
    )
    return feature_stats.feature_drift(train_df, test_df)


def approx_normal_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Approximate each feature's percentiles in normal traffic as cheap threshold candidates."""
    normal_df = read_table(spark, data_dir, "train_vectors").filter(
        F.col("label") == metrics.NORMAL
    )
    return feature_stats.estimated_percentiles(normal_df, percents)
