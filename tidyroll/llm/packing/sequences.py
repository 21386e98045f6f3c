"""Retrieval-based sequence packing: fill each context window with a seed document's top BM25 neighbours.

Based on Staniszewski et al., "Structured packing in LLM training improves long context utilization"
(2023). Every seed is scored against every unused document, so the cost is quadratic in the corpus
size. The text is shuffled twice: once to assign row IDs and once to join it with its placements.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod, xxhash64

from tidyroll.llm.common.batches import find_group_bounds, split_batches
from tidyroll.llm.common.columns import coalesce_empty
from tidyroll.llm.packing.bm25 import compute_corpus_statistics, estimate_shard_bytes
from tidyroll.llm.packing.layout import PLACEMENT_SCHEMA, WindowPacker
from tidyroll.llm.packing.search import NeighbourSearch
from tidyroll.llm.packing.tokens import DocumentEncoder
from tidyroll.operators.combine import summarise
from tidyroll.session import shuffle_partitions
from tidyroll.storage import materialise, scratch_folder, temporary_scratch

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, row_id bigint"
)
_NUMBERED_DOC_SCHEMA = "doc_id bigint, text string, text_hash bigint, row_id bigint, doc_tokens bigint, load bigint"
# A row ID holds the row's index within its shard in these low bits, and the shard ID in the high bits.
_SHARD_SHIFT = 36
_PLACEMENTS_PER_ROW = 1 << 12


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    window_size: int = 2048,
    end_id: int = 1,
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the result into sequences of `window_size` tokens.

    Each window starts with a seed document and is filled with the seed's unused neighbours from the
    whole corpus, highest score first. A task indexes about `shard_bytes` at a time. The document that
    overflows a window is split, and its remainder seeds a later window (or fills one once fewer seeds
    are needed), so only one sequence needs padding. Identical texts share a window only if nothing
    else is left. A few numbers per document are collected to the driver to track which are used.

    Returns one row per piece: `doc_id`; `start` and `length` within the document's `doc_tokens` tokens;
    `token_ids` as little-endian 32-bit integers; `sequence_id` and the `offset` in that sequence; and
    `row_id`, which is shared by all pieces of an input row and distinguishes duplicate rows.

    A null or empty text encodes to just `end_id`. Null IDs and duplicate rows are packed normally,
    a long text spans as many sequences as it needs, and ties are broken by a hash of ID and text. Other
    columns are ignored, and empty input gives empty output. The result does not depend on partitioning.
    """
    if window_size < 1:
        raise ValueError("a window must hold at least one id")
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce_empty("text").alias("text")
    )
    statistics = compute_corpus_statistics(texts)
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    hashed = texts.withColumn("text_hash", xxhash64("text"))
    shard_id = pmod(
        xxhash64("doc_id", "text_hash"), lit(statistics.load // shard_bytes + 1)
    ).cast("int")
    partitioned = hashed.withColumn("shard", shard_id).repartitionById(
        shuffle_partitions(spark), col("shard")
    )
    sorted_docs = partitioned.sortWithinPartitions("shard", "doc_id", "text_hash")
    numbered_docs = materialise(
        sorted_docs.mapInArrow(
            partial(_assign_row_ids, tokenizer=tokenizer, end_id=end_id),
            _NUMBERED_DOC_SCHEMA,
        ),
        "texts",
    )

    search = NeighbourSearch(numbered_docs, statistics, shard_bytes)
    packer = WindowPacker(
        numbered_docs.drop("doc_id", "text").toArrow(), search, window_size, shard_bytes
    )
    placements = summarise(
        _write_placements(spark, packer.places()),
        ["row_id"],
        places="collect_list(struct(*))",
    )
    docs_with_placements = numbered_docs.select("row_id", "doc_id", "text").join(
        placements, "row_id"
    )
    return docs_with_placements.mapInArrow(
        partial(_split_into_pieces, tokenizer=tokenizer, end_id=end_id), _PIECE_SCHEMA
    )


def _assign_row_ids(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard_batches in groupby(_split_by_shard(batches), itemgetter(0)):
        next_row_id = shard_id << _SHARD_SHIFT
        for _, docs in shard_batches:
            _, bounds = _get_encoder(tokenizer).encode(docs["text"], end_id)
            passthrough_cols = {
                name: docs[name] for name in ("doc_id", "text", "text_hash")
            }
            row_ids = next_row_id + np.arange(len(docs))
            estimated_bytes = estimate_shard_bytes(docs["text"])
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    "row_id": row_ids,
                    "doc_tokens": np.diff(bounds),
                    "load": estimated_bytes,
                }
            )
            next_row_id += len(docs)


def _write_placements(
    spark: SparkSession, placements: Iterator[pa.RecordBatch]
) -> DataFrame:
    """Write placements to a scratch table as they are computed, and return that table.

    Placements are passed to Spark as a few rows of arrays, since it would otherwise keep one object per placement.
    Intermediate tables used to compute them, such as the index, are removed afterwards.
    """
    folder = scratch_folder(spark, "places")
    spark.createDataFrame(PLACEMENT_SCHEMA.empty_table()).write.parquet(folder)
    with temporary_scratch(spark):
        for batch in placements:
            bounds = [*range(0, len(batch), _PLACEMENTS_PER_ROW), len(batch)]
            arrays = pa.table(
                {
                    name: pa.ListArray.from_arrays(bounds, batch[name])
                    for name in PLACEMENT_SCHEMA.names
                }
            )
            batch_df = spark.createDataFrame(arrays).select(
                inline(arrays_zip(*PLACEMENT_SCHEMA.names))
            )
            batch_df.write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, "text"):
        token_ids, bounds = _get_encoder(tokenizer).encode(docs["text"], end_id)
        doc_indices, placements = (
            docs["places"].value_parent_indices().to_numpy(),
            docs["places"].flatten(),
        )
        starts, lengths = (
            placements.field(name).to_numpy() for name in ("start", "length")
        )
        spans = zip((bounds[doc_indices] + starts).tolist(), lengths.tolist())
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "token_ids": [
                    token_ids[offset : offset + length].tobytes()
                    for offset, length in spans
                ],
                "doc_tokens": np.diff(bounds)[doc_indices],
                **{
                    name: placements.field(name)
                    for name in ("sequence_id", "offset", "row_id")
                },
            }
        )


def _get_encoder(tokenizer: Broadcast) -> DocumentEncoder:
    """Return this worker's encoder, cached on its copy of the broadcast value for reuse across tasks."""
    worker_cache = tokenizer.value
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = DocumentEncoder(worker_cache["definition"])
    return worker_cache["encoder"]


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in split_batches(batches, "text"):
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise(find_group_bounds(shard_ids)):
            yield int(shard_ids[start]), batch.slice(start, end - start)
