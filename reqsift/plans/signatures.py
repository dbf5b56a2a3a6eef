"""Jobs that run, evaluate and extend the built-in text signatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqsift.functions.text import percent_decode
from reqsift.operators import (
    detectors,
    metrics,
    scaling,
    signature_mining,
    signatures,
    splitting,
    tampering,
    triage,
)
from reqsift.operators.tampering import TamperingSettings
from reqsift.plans import stages
from reqsift.sources.requests import read_requests
from reqsift.sources.results import ResultFolder
from reqsift.sources.tables import read_table
from reqsift.sources.workspace import materialize


def _evaluate(requests: DataFrame, version: int, output_dir: str | None) -> DataFrame:
    confusion = materialize(signatures.confusion(requests, version))
    results = ResultFolder(requests.sparkSession, output_dir)
    return stages.store_signature_quality(results, confusion, version)


def evaluate_signatures_v1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate version 1 against the labels and write ``confusion_v1`` and ``class_report_v1``."""
    return _evaluate(read_requests(spark, data_dir), 1, output_dir)


def evaluate_signatures_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate version 2 against the labels and write ``confusion_v2`` and ``class_report_v2``."""
    return _evaluate(read_requests(spark, data_dir), 2, output_dir)


def signature_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for both signature versions."""
    requests = metrics.filter_labelled(read_requests(spark, data_dir))
    alarms = {
        str(version): signatures.is_flagged(version) for version in signatures.VERSIONS
    }
    report = metrics.class_report(
        metrics.compare_detectors(requests, alarms, "version"), ["version"]
    )
    return report.withColumn("version", F.col("version").cast("int"))


def signature_alerts_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with the category of each version 1 pattern that it matches."""
    return signatures.alert_lists(read_requests(spark, data_dir), 1)


def signature_matches_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's version 2 pattern matches on the raw or decoded text."""
    return signatures.match_audit(read_requests(spark, data_dir))


def signature_hits_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per attack category for both signature versions."""
    return signatures.category_totals(read_requests(spark, data_dir))


def signature_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives per version 2 pattern, in total and unique to the pattern."""
    return signatures.pattern_report(read_requests(spark, data_dir))


def signature_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true and false positives that new patterns and decoding each add to version 1."""
    return signatures.version_gains(read_requests(spark, data_dir))


def decode_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode nested percent-encoding and report the first pass at which a signature matches."""
    return signatures.decode_recursively(read_requests(spark, data_dir))


def attacked_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query and form parameters that receive attack payloads and need input validation."""
    return triage.attacked_parameters(read_requests(spark, data_dir))


def parameter_tampering_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TamperingSettings = TamperingSettings(),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Find parameters that are rare for their endpoint or have unexpected non-numeric values.

    Such tampering contains no attack tokens, so fixed patterns miss it. A baseline of normal
    traffic is built from the raw requests and written to ``parameter_baseline``. If
    ``baseline_dir`` (the output directory of an earlier run) is set, the scan reuses that baseline
    and does not read the raw requests.
    """
    requests = read_requests(spark, data_dir)
    if baseline_dir:
        baseline = read_table(spark, baseline_dir, "parameter_baseline")
    else:
        new_baseline = tampering.build_baseline(
            read_table(spark, data_dir, "raw_requests")
        )
        baseline = ResultFolder(spark, output_dir).write(
            "parameter_baseline", new_baseline
        )
    return tampering.findings(requests, baseline, settings)


def endpoint_error_ranking(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Rank endpoints by version 2 false positives and, separately, by false negatives."""
    return triage.error_prone_endpoints(read_requests(spark, data_dir), top_n)


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per class for each combination of v1, v2 and anomaly engine verdicts."""
    scaler = scaling.load(read_table(spark, data_dir, "saved_scaler"))
    return detectors.agreement(read_requests(spark, data_dir), scaler)


def suggest_new_signatures(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 20,
    min_attacks: int = 3,
    min_precision: float = 0.9,
) -> DataFrame:
    """Mine the ``top_n`` best new patterns from the decoded text of attacks that version 2 misses.

    All metrics cover only requests that version 2 does not flag. Of those, 20% are held out from
    mining, so the holdout matches show whether a pattern generalises.
    """
    requests = splitting.stratified(read_requests(spark, data_dir)).filter(
        ~signatures.is_flagged(2)
    )
    decoded_text = percent_decode(signatures.request_text()).alias("text")
    unflagged_df = materialize(
        requests.select("request_id", "label", "split", decoded_text)
    )
    train_df = splitting.select_split(unflagged_df, "train")
    regexes = signature_mining.mine_patterns(
        train_df, top_n, min_attacks, min_precision
    )
    return signature_mining.trial(unflagged_df, regexes)
