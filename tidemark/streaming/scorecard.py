"""A running scorecard of a stream: how many of its checks pass, and how many values.

The state is one row of counters, two for each spec, kept in the stream's checkpoint.  After every batch the
scorecard is written as a new version of ``validation.stream_scorecard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import missing
from tidemark.operators import catalog
from tidemark.operators.rules import Spec, ValueSets
from tidemark.plans.quarantine import tag_failures
from tidemark.sources.lake import Lake

SCORECARD = ("validation", "stream_scorecard")


def spec_counts(rows: DataFrame, specs: list[Spec], sets: ValueSets) -> DataFrame:
    """One row: for each spec, the rows that fail it (``f<i>``) and the values that it judged (``j<i>``)."""
    tagged, _ = tag_failures(rows, specs, sets)
    counters = []
    for i, s in enumerate(specs):
        counters += [F.count_if(F.array_contains("failed_specs", F.lit(s.spec_id).cast("long"))).alias(f"f{i}"),
                     F.count_if(~missing(F.col(f"`{s.column_name}`"), rows.schema[s.column_name].dataType)).alias(f"j{i}")]
    return tagged.agg(*counters)


def scorecard(spark: SparkSession, table: str, specs: list[Spec], counts: dict[str, int]) -> DataFrame:
    """Counters per spec summed up by quality dimension.  A check is a column and rule; it passes if no row fails one of its specs."""
    rows = [(table, catalog.dimension(s.rule), s.column_name, s.rule, counts.get(f"f{i}", 0), counts.get(f"j{i}", 0)) for i, s in enumerate(specs)]
    per_spec = spark.createDataFrame(rows, "Table string, Metric string, column string, rule string, failed long, judged long")
    checks = per_spec.groupBy("Table", "Metric", "column", "rule").agg(
        F.max((F.col("failed") == 0).cast("long")).alias("passed"), F.sum("failed").alias("failed"), F.sum("judged").alias("judged"))
    return checks.groupBy("Table", "Metric").agg(
        F.count("*").alias("checks"), F.sum("passed").alias("checks_passed"), F.sum("failed").alias("failed_rows"),
        (F.sum("passed") / F.count("*")).alias("pass_rate"), F.sum("judged").alias("judged_values"),
        F.try_divide(F.sum("judged") - F.sum("failed"), F.sum("judged")).alias("value_pass_rate"))


def start_scorecard(stream: DataFrame, table: str, specs: list[Spec], sets: ValueSets, lake: Lake, checkpoint: str,
                    time_col: str = "received_at", late: str = "7 days", available_now: bool = True) -> StreamingQuery:
    """Keep the scorecard of ``stream`` up to date; restart it with the same checkpoint.

    Rows of any age count: the counters belong to no time window, so the watermark never closes them.
    """
    specs = [s for s in specs if s.column_name in stream.columns]

    def publish(batch: DataFrame, _: int) -> None:
        row = batch.first()  # the one row of counters
        lake.write(scorecard(lake.spark, table, specs, row.asDict() if row else {}), *SCORECARD)

    writer = (spec_counts(stream.withWatermark(time_col, late), specs, sets).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
