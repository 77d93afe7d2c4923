"""Write a corpus as shards of binary token sequences, pre-shuffled into training order.

A trainer reads the shards sequentially. The sequence in slot ``s`` starts at byte
``s % sequences_per_shard * stride`` of shard ``s // sequences_per_shard``, so a run needs only its
step count to resume.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from sluiceway.functions.numbers import floor_div
from sluiceway.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from sluiceway.llm.batches import (
    Batches,
    column,
    map_batches,
    slice_batches,
    rebatch_by_key,
)
from sluiceway.llm.byte_pairs import BytePairs
from sluiceway.llm.feistel import FeistelPermutation
from sluiceway.llm.joins import row_key
from sluiceway.sources.filesystem import Location, get_task_file_system
from sluiceway.workspace import Workspace

_SLICE_BYTES = 2 << 20
_READ_BYTES = 8 << 20
_ORDER_BUCKETS = 1 << 14


@dataclass(frozen=True)
class TokenShards:
    """A completed set of shards, described by its ``manifest.json``."""

    folder: str
    key: str
    token_type: str
    end_of_text: int
    sequence_length: int
    sequences_per_shard: int
    n_tokens: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenShards":
        manifest = json.loads(Location(spark, f"{folder}/manifest.json").read_text())
        return cls(**manifest | {"folder": Location(spark, folder).encoded_uri()})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.token_type).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's number in the token stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def shard_uri(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:08d}.bin"

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index, which has one row per ``slot``.

        Its other columns are ``sequence_no``, ``shard``, ``byte_offset``, ``n_tokens`` and
        ``doc_ids``.
        """
        return spark.read.parquet(f"{unquote(self.folder)}/index")

    def stream(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the slots in ``[start, stop)`` as token matrices with one sequence per row."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard_id, row_offset = divmod(start, self.sequences_per_shard)
            shard_stop = min(stop, (shard_id + 1) * self.sequences_per_shard)
            fs, path = get_task_file_system(self.shard_uri(shard_id))
            with fs.open_input_file(path) as file:
                file.seek(row_offset * self.stride)
                while n_rows := min(
                    shard_stop - start, max(1, _READ_BYTES // self.stride)
                ):
                    tokens = np.frombuffer(
                        file.read(n_rows * self.stride), self.token_type
                    )
                    yield tokens.reshape(n_rows, self.sequence_length)
                    start += n_rows

    def read(self, spark: SparkSession, start: int = 0) -> DataFrame:
        """Return ``slot`` and ``tokens`` (raw bytes) for every sequence from slot ``start`` on."""

        def read_slots(batches: Batches) -> Iterator[tuple]:
            for batch in filter(len, batches):
                slot = batch[0][0].as_py()
                for rows in self.stream(slot, slot + len(batch)):
                    idx = np.arange(len(rows) + 1)
                    yield slot + idx[:-1], Ragged(
                        rows.ravel(), idx * rows.shape[1]
                    ).to_binary()
                    slot += len(rows)

        slots = spark.range(
            start, self.n_sequences, numPartitions=max(1, self.n_shards)
        )
        return map_batches(slots, read_slots, "slot bigint, tokens binary")


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: BytePairs,
    *,
    key: str = "",
    sequence_length: int = 2048,
    sequences_per_shard: int = 2048,
    n_passes: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenShards:
    """Tokenize, pack and shuffle ``docs`` into ``folder``, which must not exist yet.

    Each text is followed by the end-of-text token. The texts are concatenated in keyed-hash order,
    and the resulting stream is split into sequences; the last is padded with the same token. A
    Feistel permutation assigns each sequence a slot. The output depends only on ``key`` and the
    rows, not on their order or partitioning, so task retries are idempotent. Each shard is
    committed by a rename, and the manifest is written last.

    The token stream is materialized once, compressed. The shards are then written in ``n_passes``
    over it, each shuffling only its own share of the tokens; more passes need less scratch space.

    Null and empty texts are dropped, and rows are deduplicated on id and text. A null id is treated
    like any other id. Empty input produces a manifest and no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    text = make_valid_utf8(column(text_col)).alias("text")
    df = docs.where(column(text_col) != "").select(
        row_key(id_col, text_col).alias("key"), text
    )
    tokens_df, n_tokens = _build_token_stream(df, tokenizer, key)
    shards = TokenShards(
        target.encoded_uri(),
        key,
        tokenizer.token_type.str,
        tokenizer.end_of_text,
        sequence_length,
        sequences_per_shard,
        n_tokens,
    )
    target.make_folder()
    shards_per_pass = max(1, -(-shards.n_shards // n_passes))
    for first_shard in range(0, max(1, shards.n_shards), shards_per_pass):
        shard_ids = range(first_shard, first_shard + shards_per_pass)
        _write_shard_range(tokens_df, shards, shard_ids).write.mode("append").parquet(
            f"{folder}/index"
        )
        n_expected = min(shards.n_sequences, shard_ids.stop * sequences_per_shard)
        if shards.index(spark).count() != n_expected:
            raise RuntimeError(
                f"the index in {folder} should list {n_expected} sequences by now"
            )
        _clean_up_shuffle_files(spark)
    Location(spark, f"{folder}/manifest.json").publish_text(
        json.dumps(asdict(shards), indent=2)
    )
    return shards


def _build_token_stream(
    df: DataFrame, tokenizer: BytePairs, key: str
) -> tuple[DataFrame, int]:
    """Return each document's ``id``, ``tokens`` and ``start`` offset, plus the total token count.

    Offsets come from running sums within hash buckets, so only the bucket totals are collected.
    """
    spark = df.sparkSession
    end_of_text = tokenizer.end_of_text
    make_encoder = tokenizer.encoders(spark)

    def tokenize(batches: Batches) -> Iterator[tuple]:
        encode = make_encoder()
        for batch in slice_batches(batches, "text", max_bytes=_SLICE_BYTES):
            # Deduplicate within the batch first so a hot key cannot skew the global deduplication.
            batch = batch.take(np.unique(batch["lot"], return_index=True)[1])
            encoded = encode(batch["text"])
            sizes = encoded.lengths + 1
            tokens = np.insert(encoded.values, encoded.offsets[1:], end_of_text)
            yield batch["key"], batch["lot"], sizes, Ragged(
                tokens, lengths_to_offsets(sizes)
            ).to_binary()

    df = df.withColumn("lot", xxhash64(lit(key), "key"))
    schema = (
        StructType([*df.drop("text").schema]).add("n", "long").add("tokens", "binary")
    )
    window = Window.partitionBy("bucket").orderBy("lot", "key")
    tokens_df = Workspace(spark).keep(
        map_batches(df, tokenize, schema)
        .withColumn("bucket", pmod("lot", lit(_ORDER_BUCKETS)))
        .withColumn("is_repeat", lag("key").over(window).eqNullSafe(col("key")))
        .where("NOT is_repeat")
        .select(
            "bucket", "key.id", "tokens", "n", F.sum("n").over(window).alias("upto")
        ),
        compression="zstd",
    )
    totals = (
        tokens_df.groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("bucket")
    )
    _clean_up_shuffle_files(spark)
    offsets = lengths_to_offsets(totals["n"].to_numpy())
    buckets = spark.createDataFrame(
        pa.table({"bucket": totals["bucket"], "base": offsets[:-1]})
    )
    start = (col("base") + col("upto") - col("n")).alias("start")
    return tokens_df.join(broadcast(buckets), "bucket").select(
        "id", "tokens", start
    ), int(offsets[-1])


def _clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection to release unused shuffle files.

    Spark keeps a shuffle's files until its plan is garbage-collected, which may take hours.
    """
    spark._jvm.System.gc()


def _write_shard_range(
    tokens_df: DataFrame, shards: TokenShards, shard_ids: range
) -> DataFrame:
    """Return the index rows for ``shard_ids``. Evaluating the result writes those shards."""
    id_type = tokens_df.schema["id"].dataType.simpleString()
    schema = f"slot bigint, place int, id {id_type}, tokens binary"
    fragments = map_batches(
        tokens_df, partial(_split_into_fragments, shards, shard_ids), schema
    )
    # Slots are dense, so equal-width ranges give balanced partitions without sampling.
    n_partitions = min(
        len(shard_ids),
        int(tokens_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shard_offset = floor_div(col("slot"), shards.sequences_per_shard) - shard_ids.start
    partition_id = floor_div(shard_offset * n_partitions, len(shard_ids)).cast("int")
    return map_batches(
        fragments.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            "slot", "place"
        ),
        partial(_write_shards, shards),
        "slot bigint, sequence_no bigint, shard bigint, byte_offset bigint, n_tokens int, "
        f"doc_ids array<{id_type}>",
    )


def _split_into_fragments(
    shards: TokenShards, wanted: range, batches: Batches
) -> Iterator[tuple]:
    """Split each document's tokens at sequence boundaries and assign each fragment to a slot."""
    seq_len = shards.sequence_length
    for batch in slice_batches(batches, "tokens", max_bytes=_SLICE_BYTES):
        token_bytes = Ragged.of_bytes(batch["tokens"])
        tokens = token_bytes.values.view(shards.token_type)
        starts = batch["start"].to_numpy()
        ends = starts + token_bytes.lengths // tokens.itemsize
        n_fragments = (ends - 1) // seq_len - starts // seq_len + 1
        doc_idx = np.repeat(np.arange(len(batch)), n_fragments)
        seq_numbers = concat_ranges(starts // seq_len, n_fragments)
        fragment_starts = np.maximum(starts[doc_idx], seq_numbers * seq_len)
        sizes = np.minimum(ends[doc_idx], (seq_numbers + 1) * seq_len) - fragment_starts
        slots = shards.permutation.apply(seq_numbers)
        shard_ids = slots // shards.sequences_per_shard
        selected = np.flatnonzero(
            (shard_ids >= wanted.start) & (shard_ids < wanted.stop)
        )
        fragments = Ragged(tokens, lengths_to_offsets(sizes)).to_binary().take(selected)
        yield slots[selected], fragment_starts[selected] % seq_len, batch["id"].take(
            doc_idx[selected]
        ), fragments


def _write_shards(shards: TokenShards, batches: Batches) -> Iterator[tuple]:
    """Write sorted fragments to their shards and yield the index rows."""

    def split_by_shard() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in rebatch_by_key(batches, "slot"):
            shard_ids = batch["slot"].to_numpy() // shards.sequences_per_shard
            for start, stop in pairwise(run_offsets(shard_ids)):
                yield int(shard_ids[start]), batch[start:stop]

    for shard_id, group in groupby(split_by_shard(), key=lambda pair: pair[0]):
        yield from _write_shard(shards, shard_id, (batch for _, batch in group))


def _write_shard(
    shards: TokenShards, shard_id: int, shard_batches: Batches
) -> Iterator[tuple]:
    fs, path = get_task_file_system(shards.shard_uri(shard_id))
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        for batch in shard_batches:
            slot_offsets = run_offsets(batch["slot"].to_numpy())
            slots = batch["slot"].to_numpy()[slot_offsets[:-1]]
            sequences = Ragged.of_bytes(batch["tokens"]).joined(slot_offsets)
            tokens = sequences.values.view(shards.token_type)
            n_tokens = sequences.lengths // tokens.itemsize
            pad_positions = np.repeat(
                np.cumsum(n_tokens), shards.sequence_length - n_tokens
            )
            file.write(np.insert(tokens, pad_positions, shards.end_of_text).tobytes())
            yield (
                slots,
                shards.permutation.invert(slots),
                np.full(len(slots), shard_id),
                slots % shards.sequences_per_shard * shards.stride,
                n_tokens,
                pa.ListArray.from_arrays(slot_offsets, batch["id"]),
            )
    fs.move(temp_path, path)
