"""Streaming detection jobs that use the same operators as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from reqsift.operators import detectors, forest, scaling, signatures
from reqsift.operators.forest import ForestSettings
from reqsift.operators.rules import DEFAULT_THRESHOLD
from reqsift.sources.schemas import FOREST_PREDICTIONS, PARSED_REQUESTS, RAW_REQUESTS
from reqsift.sources.tables import read_table
from reqsift.streaming.runner import TriggerConfig, StreamJob


def stream_signature_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a row to ``signature_alerts`` for each request matching the version 2 signatures."""
    job = StreamJob(spark, "signature_alerts", output_dir, trigger_config)
    requests = job.source(data_dir, "parsed_requests", PARSED_REQUESTS)
    return job.append("signature_alerts", signatures.alerted_requests(requests, 2))


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score raw deliveries with the saved scaler and upsert the latest verdict per request."""
    scaler = scaling.load(read_table(spark, data_dir, "saved_scaler"))
    job = StreamJob(spark, "score_requests", output_dir, trigger_config)
    raw_requests = job.source(data_dir, "raw_requests", RAW_REQUESTS)
    verdicts = detectors.delivery_verdicts(raw_requests, scaler, threshold)
    table = job.results.upsert_table(
        "verdicts", verdicts.schema, ["request_id"], "delivered_at"
    )
    job.for_each_batch(verdicts, lambda batch_df, _: table.merge(batch_df))
    return table.read().drop("delivered_at")


def stream_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Append the forest's prediction for each incoming request to ``forest_predictions``.

    If ``output_dir`` has no ``forest_model``, one is trained and saved first. Scoring always uses
    the saved model, so identical requests get identical probabilities across restarts. A scaler
    saved with the model takes precedence over ``saved_scaler``.
    """
    job = StreamJob(spark, "forest_scoring", output_dir, trigger_config)
    requests = job.source(data_dir, "parsed_requests", PARSED_REQUESTS)
    model_path = job.results.path("forest_model")
    if not forest.is_stored(spark, model_path):
        train_vectors = read_table(spark, data_dir, "train_vectors")
        forest.save(spark, forest.train(train_vectors, settings), model_path)
    model = forest.load(spark, model_path)
    scaler = model.scaler or scaling.load(read_table(spark, data_dir, "saved_scaler"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.results.write_batch(
            "forest_predictions", batch_id, forest.predictions(model, batch_df)
        )

    job.for_each_batch(detectors.vectors(requests, scaler), process_batch)
    return job.results.read("forest_predictions", FOREST_PREDICTIONS)
