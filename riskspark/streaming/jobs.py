"""Structured Streaming versions of request scoring and prediction-log counts.

Both read a table folder as a file stream, apply the same column transforms
as the batch jobs, and keep their progress in a checkpoint folder, so a
restarted query resumes where it stopped: the file source replays nothing it
has committed, and the sinks below are idempotent per micro-batch.

Aggregates run in update mode.  Each micro-batch's updated rows are written
to ``<sink>/batch_id=<n>`` (overwriting that folder if the batch is re-run),
and the current state is the latest row per key over all batches.  State is
keyed by (model, band) or (model, day), so it grows with the number of keys,
not with the number of rows; late rows simply update their day's key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.core import utc_day
from riskspark.operators import stored_network as sn
from riskspark.operators.features import add_features, load_feature_specs
from riskspark.operators.scoring import risk_band
from riskspark.plans.requests import RequestModels, score_request_frame
from riskspark.plans.scoring import PROCESSED_FEATURES_SQL
from riskspark.session import run_folder
from riskspark.sources.tables import read_table, table_path

BANDS = ("low", "medium", "high")


def table_stream(spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A file stream over one table: its folder, or its single file picked
    out of the data folder with a glob filter.

    Each micro-batch costs planning and one task per state partition, so its
    size is set in bytes: many small files share one."""
    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    local = path.replace("file:", "")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def _upsert_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def latest_state(spark: SparkSession, sink: str, keys, values) -> DataFrame:
    """The latest row per key over all micro-batches written by an upsert sink."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{v}").alias(v) for v in values])


def append_stream(rows: DataFrame, folder: str) -> None:
    """Run (or resume) a stream that appends its rows to ``<folder>/records``, until the source is drained."""
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{folder}/checkpoints/records")
             .option("path", f"{folder}/records").trigger(availableNow=True).start())
    query.awaitTermination()


def count_stream(spark: SparkSession, folder: str, keys: list[str], name: str, condition: str = "true") -> None:
    """Read ``<folder>/records`` as a stream and keep the number of records per key."""
    schema = spark.read.parquet(f"{folder}/records").schema
    query = (spark.readStream.schema(schema).parquet(f"{folder}/records").where(condition)
             .groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
             .writeStream.outputMode("update").foreachBatch(_upsert_writer(f"{folder}/band_counts"))
             .option("checkpointLocation", f"{folder}/checkpoints/band_counts")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_request_stream(spark: SparkSession, data_dir: str, folder: str):
    """Run (or resume) the two stages until the source is drained: scored
    records are appended to a Parquet sink, and that sink is read as a
    stream to keep the per-model, per-band counts."""
    models = RequestModels(spark, data_dir)
    append_stream(score_request_frame(table_stream(spark, data_dir, "score_requests"), models), folder)
    count_stream(spark, folder, ["model_key", "risk_level"], "n_records", "status = 'ok'")


def band_counts_state(spark: SparkSession, folder: str) -> DataFrame:
    state = latest_state(spark, f"{folder}/band_counts", ["model_key", "risk_level"], ["n_records"])
    # every model gets a row for each of the fixed risk bands, zero when unseen
    models = state.select("model_key").distinct().select(
        "model_key", F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("risk_level"))
    return (models.join(state, on=["model_key", "risk_level"], how="left")
            .select("model_key", "risk_level", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records")))


def request_stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score requests as a stream; returns the running count of scored
    records per model and band once the stream has caught up.  The scored
    records are in ``<out_dir>/records``."""
    folder = out_dir or run_folder(spark, "request_stream")
    run_request_stream(spark, data_dir, folder)
    return band_counts_state(spark, folder)


def run_network_stream(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Score arriving encounters with the stored network and count them by band, until the source is drained.

    The ids of all encounters seen are kept as streaming state, without a time limit,
    so a resent copy is recognised however late it comes and after a restart.  Ids of
    more encounters than fit in memory need Spark's RocksDB state store.
    """
    layers = sn.load_network(read_table(spark, data_dir, "network_weights"))
    specs = load_feature_specs(read_table(spark, data_dir, "feature_transforms"))
    arrived = table_stream(spark, data_dir, "cohort").dropDuplicates(["encounter_id"])
    scored = sn.score(add_features(arrived, specs, keep=["encounter_id"]), layers, [s.name for s in specs])
    p = F.col("predicted_probability")
    append_stream(scored.select("*", (p >= 0.5).cast("int").alias("predicted_label"), risk_band(p).alias("risk_level")), folder)
    count_stream(spark, folder, ["risk_level"], "n_encounters")


def network_stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encounters per risk band once the stream of the cohort has caught up.  Their scores are in ``<out_dir>/records``."""
    folder = out_dir or run_folder(spark, "network_stream")
    run_network_stream(spark, data_dir, folder)
    counts = latest_state(spark, f"{folder}/band_counts", ["risk_level"], ["n_encounters"])
    bands = spark.range(1).select(F.explode(F.array(*map(F.lit, BANDS))).alias("risk_level"))
    return bands.join(counts, "risk_level", "left").select("risk_level", F.coalesce("n_encounters", F.lit(0)).cast("long").alias("n_encounters"))


def daily_log_counts(log: DataFrame) -> DataFrame:
    """Per model and UTC day of prediction: predictions, high-risk ones and
    the mean of valid probabilities (works on a batch or a streaming frame)."""
    p = F.col("predicted_probability")
    valid = p.isNotNull() & (p >= 0) & (p <= 1)
    return log.groupBy("model_name", utc_day(F.col("prediction_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.count_if(valid & (p >= 0.7)).alias("n_high"),
        F.avg(F.when(valid, p)).alias("mean_probability"))


def run_log_stream(spark: SparkSession, data_dir: str, folder: str):
    counts = daily_log_counts(table_stream(spark, data_dir, "prediction_log"))
    query = (counts.writeStream.outputMode("update").foreachBatch(_upsert_writer(f"{folder}/daily_counts"))
             .option("checkpointLocation", f"{folder}/checkpoints/daily_counts")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def prediction_log_stream_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily counts of logged predictions per model, maintained from the log
    read as a stream; late rows update their own day."""
    folder = out_dir or run_folder(spark, "log_stream")
    run_log_stream(spark, data_dir, folder)
    return latest_state(spark, f"{folder}/daily_counts", ["model_name", "day"],
                        ["n_predictions", "n_high", "mean_probability"])


def _hidden_layer_sql(k: int) -> str:
    return f"""v{k} AS (SELECT encounter_id, unit_index AS input_index,
    greatest(0, (any_value(bias) + sum(value * v) - any_value(mean)) / sqrt(any_value(variance) + 0.00001)
      * any_value(scale) + any_value(shift)) AS v
  FROM v{k - 1} JOIN w USING (input_index) JOIN n USING (layer_index, unit_index)
  WHERE layer_index = {k} GROUP BY encounter_id, unit_index)"""


NETWORK_BAND_COUNTS_SQL = f"""
WITH {PROCESSED_FEATURES_SQL.strip()},
n AS (SELECT layer_index, unit_index, max(value) FILTER (WHERE kind = 'bias') AS bias,
    max(value) FILTER (WHERE kind = 'norm_mean') AS mean, max(value) FILTER (WHERE kind = 'norm_variance') AS variance,
    max(value) FILTER (WHERE kind = 'norm_scale') AS scale, max(value) FILTER (WHERE kind = 'norm_shift') AS shift
  FROM network_weights GROUP BY ALL),
w AS (SELECT DISTINCT layer_index, unit_index, input_index, value FROM network_weights WHERE kind = 'weight'),
v0 AS (SELECT encounter_id, feature_index AS input_index, x AS v FROM fx),
{", ".join(map(_hidden_layer_sql, (1, 2, 3)))},
p AS (SELECT encounter_id, 1 / (1 + exp(-(any_value(bias) + sum(value * v)))) AS p
  FROM v3 JOIN w USING (input_index) JOIN n USING (layer_index, unit_index) WHERE layer_index = 4 GROUP BY encounter_id)
SELECT b.risk_level, count(p.p) AS n_encounters
FROM (VALUES ('low', 0.0, 0.2), ('medium', 0.2, 0.5), ('high', 0.5, 2.0)) b(risk_level, low, high)
LEFT JOIN p ON p.p >= b.low AND p.p < b.high GROUP BY b.risk_level
"""

PREDICTION_LOG_STREAM_COUNTS_SQL = """
SELECT model_name, (prediction_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_predictions,
  count(*) FILTER (WHERE predicted_probability >= 0.7 AND predicted_probability <= 1) AS n_high,
  avg(CASE WHEN predicted_probability >= 0 AND predicted_probability <= 1 THEN predicted_probability END)
    AS mean_probability
FROM prediction_log GROUP BY 1, 2
"""
