"""Replay stored tables through a streaming job to rebuild its result from historical data."""

from pyspark.sql import DataFrame

from tidyroll.storage import SCRATCH_CODEC, glob_paths, move
from tidyroll.streaming.job import StreamJob


def backfill(
    job: StreamJob, *tables: DataFrame, by: str, num_batches: int = 3
) -> DataFrame:
    """Stream every row of the tables through a new job, and return its stored result.

    Rows are hash-partitioned into batches on the unique column `by`, so they arrive in arbitrary
    order. Each batch is moved to a landing directory in the job's folder; the job then resumes from
    its checkpoint, processes the new data and stops.
    """
    spark = job.spark
    tables_by_folder = {
        f"{job.folder}/backfill-{i}": table for i, table in enumerate(tables)
    }
    for folder, table in tables_by_folder.items():
        batched = table.selectExpr(
            "*", f"pmod(xxhash64({by}), {num_batches}) AS instalment"
        )
        batched.write.parquet(
            f"{folder}/waiting", partitionBy="instalment", compression=SCRATCH_CODEC
        )

    streams = (
        spark.readStream.schema(table.schema).parquet(f"{folder}/landed-*")
        for folder, table in tables_by_folder.items()
    )
    writer = job.writer(*streams).trigger(availableNow=True)
    for batch_index in range(num_batches):
        for folder, table in tables_by_folder.items():
            landing_path = f"{folder}/landed-{batch_index}"
            if staged_paths := glob_paths(
                spark, f"{folder}/waiting/instalment={batch_index}"
            ):
                move(spark, staged_paths[0], landing_path)
            else:
                # Write an empty batch so the job still creates its tables.
                table.where("false").write.parquet(landing_path)
        writer.start().awaitTermination()
    return job.read()
