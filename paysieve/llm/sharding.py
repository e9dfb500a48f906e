"""Sharding by a two-pass external shuffle: scatter into small buckets, then Fisher-Yates inside each."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import integer_divide
from paysieve.functions.randomness import seeded_hash
from paysieve.llm.corpus import Corpus
from paysieve.operators.joins import lookup_join
from paysieve.operators.measured import materialize
from paysieve.operators.running import add_running_total
from paysieve.roles import SEED
from paysieve.sources.folders import Versions

BUCKET_ROWS = 256
TASK_BYTES = 64 << 20


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = SEED,
    bucket_rows: int = BUCKET_ROWS,
    task_bytes: int = TASK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `shard` and `slot`, the row's place in its shard from 0, so that the shards hold a uniform permutation.

    A seeded hash sends each row to a bucket, each bucket is shuffled, and the buckets laid end to end are cut into
    shards whose row counts are at most one apart. The order depends on the ids, the seed and `bucket_rows` alone,
    not on partitioning. The rows move once, and no source or text can crowd a bucket.

    Every row gets a place of its own, whatever its text and even if its id is null or repeated. With fewer rows
    than shards, the last shards are empty. Input columns named `shard` or `slot` are replaced.

    Args:
        bucket_rows: the expected number of rows in a bucket.
        task_bytes: the text that one task takes, as a run of consecutive buckets.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    corpus = Corpus.of(docs, id_column, text_column)
    n_buckets = max(1, math.ceil(corpus.n_rows / bucket_rows))
    n_bytes = corpus.rows.agg(F.sum(F.octet_length(corpus.text))).first()[0] or 0
    n_tasks = min(
        n_buckets,
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_bytes / task_bytes),
        ),
    )
    bucket = F.pmod(seeded_hash(seed, "scatter", F.col("doc")), F.lit(n_buckets))
    task = integer_divide(bucket * n_tasks, F.lit(n_buckets)).cast("int")
    scattered = corpus.rows.withColumns({"bucket": bucket, "task": task})

    # Only a task's first position has to be sent to its rows. The rest follows from counting inside the task.
    counts = scattered.groupBy("task").count()
    ends = add_running_total(
        counts, "end", F.col("count"), by=[], order=["task"], n_rows=n_tasks
    )
    starts = materialize(
        ends.select("task", (F.col("end") - F.col("count")).alias("start"))
    )
    dealt = lookup_join(
        scattered, starts, ["task"], "inner", unique=True
    ).repartitionById(n_tasks, "task")

    in_task = Window.partitionBy("task").orderBy("bucket")
    in_bucket = Window.partitionBy("task", "bucket").orderBy("doc")
    whole_bucket = in_bucket.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = dealt.withColumns(
        {
            "arrival": F.row_number().over(in_bucket) - 1,
            "size": F.count("*").over(whole_bucket),
        }
    )
    ranked = ranked.withColumn("start", F.col("start") + F.rank().over(in_task) - 1)
    placed = ranked.withColumn(
        "position", F.col("start") + _fisher_yates_position(seed)
    )
    return corpus.restore(
        placed, _assign_shard_and_slot(F.col("position"), corpus.n_rows, n_shards)
    )


def write_shards(sharded: DataFrame, output: Versions) -> DataFrame:
    """Publish the rows with one folder per shard, and return the stored table.

    A shard's files, read in the order of their part numbers, give its rows in slot order.
    """
    with output.publish() as version:
        writer = sharded.sortWithinPartitions("shard", "slot").write.option(
            "compression", "zstd"
        )
        writer.partitionBy("shard").parquet((version / "shards").path)
    return version.read("shards", sharded.schema)


def _fisher_yates_position(seed: int) -> Column:
    """Where the bucket's shuffle leaves the row that arrived as number `arrival`.

    Step i of the shuffle swaps place i with a random place up to i. The draws are hashes of the bucket and the
    step, so each row can follow its own way through the swaps and the bucket never has to become one array.
    """

    def swap(place: Column, step: Column) -> Column:
        drawn = F.pmod(seeded_hash(seed, "swap", F.col("bucket"), step), step + 1)
        return F.when(place == step, drawn).when(place == drawn, step).otherwise(place)

    arrival = F.col("arrival").cast("bigint")
    return F.aggregate(F.sequence(arrival, F.col("size") - 1), arrival, swap)


def _assign_shard_and_slot(
    position: Column, n_rows: int, n_shards: int
) -> dict[str, Column]:
    """The shard and slot of a position, where the first shards take the rows that do not divide evenly."""
    short, n_long = divmod(n_rows, n_shards)
    is_in_long = position < n_long * (short + 1)
    offset = F.when(is_in_long, position).otherwise(position - n_long)
    length = F.when(is_in_long, short + 1).otherwise(max(short, 1))
    return {
        "shard": integer_divide(offset, length).cast("int"),
        "slot": offset % length,
    }
