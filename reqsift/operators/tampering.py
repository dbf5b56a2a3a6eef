"""Detect parameter tampering: requests that deviate from an endpoint's normal-traffic baseline.

An *endpoint* is a URL path up to its first '?'. Parameters are parsed from both the query string
and the body, and are compared exactly, without decoding. A parameter is *numeric* in a request if
all its values consist of ASCII digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqsift.functions.numeric import total
from reqsift.functions.text import or_empty
from reqsift.operators import cleaning, metrics
from reqsift.operators.deliveries import DELIVERY_KEY, latest_deliveries
from reqsift.operators.salting import with_group_values

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64

# Capture the names of all parameters and of those with non-numeric values, respectively.
_PARAM_NAME_PATTERN = "&([^&=]*+)="
_NON_NUMERIC_PARAM_PATTERN = _PARAM_NAME_PATTERN + r"(?![0-9]++(?:&|\z))"

_PARAM_USAGE_KEY = ("endpoint", "param", "is_number")


@dataclass(frozen=True)
class TamperingSettings:
    """Detection thresholds. An endpoint is checked once it has ``min_requests`` in the baseline.

    A parameter is expected if at least ``expected_percent`` of those requests contain it. It must
    be numeric if it is numeric in at least ``numeric_percent`` of the requests that contain it.
    """

    min_requests: int = 20
    expected_percent: int = 1
    numeric_percent: int = 95


def _parameter_lists(requests: DataFrame, *keep: str) -> DataFrame:
    """Extract ``endpoint`` and distinct ``params``, of which the first ``numbers`` are numeric."""
    param_text = F.concat(
        F.lit("&"), or_empty("query_string"), F.lit("&"), or_empty("body")
    )
    parsed = requests.select(
        *keep,
        F.substring_index(or_empty("url_path"), "?", 1).alias("endpoint"),
        F.regexp_extract_all(param_text, F.lit(_PARAM_NAME_PATTERN)).alias("names"),
        F.regexp_extract_all(param_text, F.lit(_NON_NUMERIC_PARAM_PATTERN)).alias(
            "texts"
        ),
    ).withColumn("names", F.array_except("names", "texts"))
    params = F.array_union("names", "texts").alias("params")
    return parsed.select(*keep, "endpoint", params, F.size("names").alias("numbers"))


def build_baseline(raw: DataFrame) -> DataFrame:
    """Build a baseline from the requests whose latest delivery is labelled normal.

    Per ``endpoint`` and ``param``, ``senders`` counts the requests containing the parameter and
    ``number_senders`` those where it is numeric. The row with a null ``param`` holds the
    endpoint's total request count. Parameter values are never shuffled.
    """
    param_lists = _parameter_lists(
        cleaning.clean(raw, DELIVERY_KEY), *DELIVERY_KEY, "label"
    )
    latest = latest_deliveries(param_lists, "label", "endpoint", "params", "numbers")
    exploded_params = F.posexplode(F.array_append("params", F.lit(None).cast("string")))
    return (
        latest.filter(F.col("label") == metrics.NORMAL)
        .select("endpoint", "numbers", exploded_params.alias("place", "param"))
        .groupBy("endpoint", "param")
        .agg(
            F.count("*").alias("senders"),
            F.count_if(F.col("place") < F.col("numbers")).alias("number_senders"),
        )
    )


def _fits_broadcast(baseline: DataFrame) -> bool:
    row_bytes = (
        F.octet_length(F.concat_ws("", "endpoint", "param")) + _ROW_OVERHEAD_BYTES
    )
    return baseline.agg(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def _find_parameter_anomalies(
    uses: DataFrame,
    baseline: DataFrame,
    settings: TamperingSettings,
    share: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the anomalous rows of ``uses`` with their ``finding`` and baseline counts."""
    endpoint_requests = F.col("endpoint_requests")
    param_requests = F.col("param_requests")
    endpoints = baseline.filter(
        F.isnull("param") & (F.col("senders") >= settings.min_requests)
    )
    endpoints = endpoints.select(
        "endpoint", F.col("senders").alias("endpoint_requests")
    )
    joined = (
        uses.join(share(endpoints), "endpoint")
        .join(share(baseline), ["endpoint", "param"], "left")
        .withColumn("param_requests", F.coalesce("senders", F.lit(0)))
    )
    expects_numeric = (
        100 * F.col("number_senders") >= settings.numeric_percent * param_requests
    )
    finding = F.when(
        100 * param_requests < settings.expected_percent * endpoint_requests,
        "unexpected",
    ).when(expects_numeric & ~F.col("is_number"), "not_numeric")
    return joined.withColumn("finding", finding).filter(F.isnotnull("finding"))


def findings(
    requests: DataFrame,
    baseline: DataFrame,
    settings: TamperingSettings = TamperingSettings(),
) -> DataFrame:
    """Return one row per request and parameter the baseline marks 'unexpected' or 'not_numeric'.

    A baseline of up to ``MAX_BROADCAST_BYTES`` is broadcast to avoid shuffling the requests. A
    larger one is joined to the distinct parameter usage keys, and the findings are joined back to
    the requests with a salted join, which spreads a skewed endpoint across many tasks.
    """
    uses = (
        _parameter_lists(requests, "request_id")
        .select(
            "request_id",
            "endpoint",
            "numbers",
            F.posexplode("params").alias("place", "param"),
        )
        .withColumn("is_number", F.col("place") < F.col("numbers"))
    )
    if _fits_broadcast(baseline):
        anomalies = _find_parameter_anomalies(uses, baseline, settings, F.broadcast)
    else:
        anomalies = with_group_values(
            uses.select("request_id", F.struct(*_PARAM_USAGE_KEY).alias("use")),
            "use",
            "request_id",
            derive=lambda groups: _find_parameter_anomalies(
                groups.select("*", "use.*"), baseline, settings
            ),
        )
    count_columns = ("endpoint_requests", "param_requests")
    return anomalies.select(
        "request_id", "param", "endpoint", "finding", *count_columns
    )
