"""Store token ids in Arrow stream files that a trainer can memory-map for zero-copy random access.

A dataset is a directory with ``shards/*.arrows`` and a Parquet ``manifest`` that lists them in order. Each shard holds
whole documents, concatenated and split into fixed-length sequences. Its record batches have one row per sequence:

- ``input_ids``: a fixed-size list of unsigned integers, 16-bit if the vocabulary fits and 32-bit otherwise.
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of the shard.
- ``documents``: the ``doc_id``, ``offset`` and ``n_tokens`` of each document that starts in this sequence.
"""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from casemill.llm.arrays import Batches, to_binary_array, to_list_array, offsets
from casemill.llm.frames import select_id_and_text, with_running_totals, stored
from casemill.llm.tokens import TOKEN_ID_DTYPE, Encoder
from casemill.sources.filesystem import Folder, escape_glob
from casemill.sources.task_files import resolve_filesystem

SHARD_TOKENS = 1 << 24
SEQUENCES_PER_BATCH = 256

_SHARD_SCHEMA = "part bigint, number bigint, file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# (document ids, concatenated token ids, token count per document)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class TokenShard:
    """Random-access reader for the sequences in one shard. Local files are memory-mapped and never copied."""

    def __init__(self, uri: str):
        fs, path = resolve_filesystem(uri)
        with fs.open_input_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self.sequence_length = self._batches[0]["input_ids"].type.list_size

    def __len__(self) -> int:
        return (len(self._batches) - 1) * len(self._batches[0]) + len(self._batches[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_index, row_index = divmod(range(len(self))[number], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, first_token: int = 0) -> Batches:
        """Yield batches of the shard's documents in order. ``first_token`` is the token count of all earlier shards."""
        tokens = pa.chunked_array(
            [batch["input_ids"].flatten() for batch in self._batches]
        )
        position = 0
        for batch in self._batches:
            doc_ids, _, n_tokens = batch["documents"].flatten().flatten()
            bounds = position + offsets(n_tokens.to_numpy())
            ids = to_binary_array(
                tokens[position : bounds[-1]].to_numpy().astype(TOKEN_ID_DTYPE),
                n_tokens.to_numpy(),
            )
            start = first_token + bounds[:-1]
            position = bounds[-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": start, "n_tokens": n_tokens, "ids": ids}
            )


def _group_into_shards(
    encoded_batches: Iterable[_EncodedBatch], shard_tokens: int
) -> Iterator[list[_EncodedBatch]]:
    """Group whole documents into shards, closing each shard once it has at least ``shard_tokens`` tokens."""
    shard, remaining_tokens = [], shard_tokens
    for doc_ids, ids, lengths in encoded_batches:
        bounds, start = offsets(lengths), 0
        while start < len(lengths):
            end = min(
                np.searchsorted(bounds, bounds[start] + remaining_tokens), len(lengths)
            )
            shard.append(
                (
                    doc_ids.take(np.arange(start, end)),
                    ids[bounds[start] : bounds[end]],
                    lengths[start:end],
                )
            )
            remaining_tokens = remaining_tokens - (bounds[end] - bounds[start])
            start = end
            if remaining_tokens <= 0:
                yield shard
                shard, remaining_tokens = [], shard_tokens
    if shard:
        yield shard


def _build_sequences(
    shard: list[_EncodedBatch], sequence_length: int, pad_id: int
) -> pa.Table:
    doc_ids, ids, lengths = zip(*shard)
    bounds = offsets(np.concatenate(lengths))
    padded = np.concatenate(
        [*ids, np.full(-bounds[-1] % sequence_length, pad_id, ids[0].dtype)]
    )
    mask = np.ones(len(padded), bool)
    mask[bounds[-1] :] = False
    sequence_index, offset = np.divmod(bounds[:-1], sequence_length)
    doc_metadata = pa.record_batch(
        {
            "doc_id": pa.concat_arrays(doc_ids),
            "offset": offset,
            "n_tokens": np.diff(bounds),
        }
    )
    documents_per_sequence = np.bincount(
        sequence_index, minlength=len(padded) // sequence_length
    )
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), sequence_length
            ),
            "documents": to_list_array(
                doc_metadata.to_struct_array(), documents_per_sequence
            ),
        }
    )


def _write_stream(sequences: pa.Table, shard_dir: str, filename: str) -> None:
    fs, path = resolve_filesystem(shard_dir)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{filename}") as sink, pa.ipc.new_stream(
        sink, sequences.schema
    ) as writer:
        writer.write_table(sequences, max_chunksize=SEQUENCES_PER_BATCH)


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    dataset_dir: str,
    sequence_length: int,
    pad_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order as a new dataset, and return its manifest.

    Each row is a separate document. Null ids sort last and ties are broken by text hash. A null or empty text encodes
    to just the end token, and empty input produces an empty manifest. Executors must be able to access ``dataset_dir``
    through pyarrow.

    Each task writes its own range of ids, using file names unique to the task attempt. The manifest is committed last
    and lists only files from successful attempts, so orphaned files from a lost executor are never read.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, dataset_dir)
    if target.exists("manifest"):
        raise FileExistsError(f"{dataset_dir} already holds a data set")
    shard_dir = target.uri("shards")
    storage_dtype = (
        np.uint16 if max(encoder.largest_id, pad_id) < 1 << 16 else np.uint32
    )

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        encoded = (
            (batch["doc_id"], ids.astype(storage_dtype), lengths)
            for batch, ids, lengths in encoder.encode(batches)
        )
        for shard_index, shard in enumerate(_group_into_shards(encoded, shard_tokens)):
            filename = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.arrows"
            sequences = _build_sequences(shard, sequence_length, pad_id)
            _write_stream(sequences, shard_dir, filename)
            entry = {
                "part": partition_id,
                "number": shard_index,
                "file": filename,
                "n_documents": sum(len(doc_ids) for doc_ids, _, _ in shard),
                "n_sequences": len(sequences),
                "n_tokens": sum(len(ids) for _, ids, _ in shard),
            }
            yield pa.RecordBatch.from_pylist([entry])

    # The last sort key lets duplicate rows spread across range partitions, which limits skew.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    keyed_docs = select_id_and_text(
        docs, xxhash64("text").alias("text_hash"), spark_partition_id().alias("origin")
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = stored(sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA))
    cumulative = with_running_totals(
        shards,
        col("part"),
        ["number"],
        token_end="n_tokens",
        sequence_end="n_sequences",
    )
    cumulative.selectExpr(
        "file",
        "token_end - n_tokens AS first_token",
        "sequence_end - n_sequences AS first_sequence",
        "n_documents",
        "n_sequences",
        "n_tokens",
    ).write.parquet(f"{target.path}/manifest")
    return read_manifest(spark, dataset_dir)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return one row per shard with its ``file``, global ``first_token`` and ``first_sequence`` offsets, and counts."""
    return spark.read.parquet(escape_glob(f"{dataset_dir}/manifest"))


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (packed 32-bit integers)."""
    shard_dir = Folder(spark, dataset_dir).uri("shards")

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from TokenShard(f"{shard_dir}/{entry['file']}").documents(
                    entry["first_token"]
                )

    shards = read_manifest(spark, dataset_dir).select("file", "first_token")
    n_partitions = min(
        max(shards.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return shards.repartition(n_partitions).mapInArrow(read_partition, _DOCUMENT_SCHEMA)
