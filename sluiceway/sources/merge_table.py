"""A Parquet table with one row per key, maintained through upserts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sluiceway.functions.time import utc_day
from sluiceway.sources.commits import BatchId, Commit, CommitFolder
from sluiceway.sources.filesystem import Location

DEFAULT_BUCKETS = 8

# Number of segments at one compaction level that are merged into one segment at the next.
FAN_IN = 8


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its expression. It derives from the key, so keys never move."""

    name: str
    value: Column


def partition_by_day(time_key: str) -> Partitioning:
    return Partitioning(f"day_of_{time_key}", utc_day(col(time_key)))


def partition_by_hash(
    keys: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> Partitioning:
    return Partitioning(f"bucket_of_{buckets}", pmod(xxhash64(*keys), lit(buckets)))


# Maps each partition to its segments, oldest first, as [commit folder, compaction level].
PartitionSegments = Mapping[str, list[list[str | int]]]


class MergeTable:
    """A merge-on-read table that upserts rows by key.

    ``reduce`` aggregates rows with the table's schema to one row per key, and must give the same
    result on partially reduced input. If it is also insensitive to order and duplicates, like
    ``max``, then merges are idempotent and can be applied in any order.

    A merge writes only its own reduced rows, adding one segment to each affected partition.
    Segments are reduced on read. Once a partition has ``fan_in`` segments at one level, they are
    compacted into one at the next, so write amplification is logarithmic. Each step commits
    atomically; readers see the previous version while it is in progress or if it fails.

    A merge shuffles once to reduce and again to limit the files per segment. If ``sort_keys`` lists
    the key columns, a single range repartition on the partition column and key does both.
    ``reduce`` then also receives the partition column and must group by it, followed by the keys.
    There is no map-side aggregation before that shuffle, so it suits data with few rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reduce: Callable[[DataFrame], DataFrame],
        partitioning: Partitioning,
        fan_in: int = FAN_IN,
        sort_keys: Sequence[str] = (),
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._reduce = reduce
        self._partitioning = partitioning
        self._fan_in = fan_in
        self._sort_keys = sort_keys

    def read(self) -> DataFrame:
        """Read the latest snapshot. Only partitions with multiple segments are shuffled."""
        commit = self._folder.latest()
        if not commit.note:
            raise FileNotFoundError(f"nothing has been merged into {commit.root} yet")
        fragmented = _fragmented_partitions(commit.note["pieces"])
        compacted = {
            name: segs
            for name, segs in commit.note["pieces"].items()
            if name not in fragmented
        }
        df = self._read(commit, compacted)
        return (
            df.unionByName(self._read_reduced(commit, fragmented)) if fragmented else df
        )

    def merge(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert rows into the table. An already committed ``batch_id`` is skipped."""
        if self._folder.holds(batch_id):
            return
        with self._folder.commit(batch_id) as commit:
            self._write(commit, df, replaced={})
        while to_compact := self._due(commit.note["pieces"]):
            commit = self._compact(to_compact)

    def compact(self) -> None:
        """Compact each partition into one segment to minimize read cost. The data is unchanged."""
        if fragmented := _fragmented_partitions(
            self._folder.latest().note.get("pieces", {})
        ):
            self._compact(fragmented)

    def superseded_paths(self) -> list[str]:
        """Return folders the latest snapshot no longer references, for retention cleanup."""
        commits = self._folder.commits()
        segments = commits[-1].note["pieces"].values() if commits else ()
        live_folders = {folder for segs in segments for folder, _ in segs}
        return [commit.path for commit in commits if commit.folder not in live_folders]

    def _due(self, segments: PartitionSegments) -> PartitionSegments:
        candidates = {
            name: [seg for seg in segs if seg[1] == segs[-1][1]]
            for name, segs in segments.items()
        }
        return {
            name: segs for name, segs in candidates.items() if len(segs) >= self._fan_in
        }

    def _compact(self, segments: PartitionSegments) -> Commit:
        with self._folder.commit() as commit:
            self._write(commit, self._read(commit, segments), replaced=segments)
        return commit

    def _reduce_and_place(self, df: DataFrame) -> DataFrame:
        name = self._partitioning.name
        value = self._partitioning.value
        if not self._sort_keys:
            return self._reduce(df).withColumn(name, value).hint("rebalance", name)
        return self._reduce(
            df.withColumn(name, value).repartitionByRange(name, *self._sort_keys)
        )

    def _read_reduced(self, commit: Commit, segments: PartitionSegments) -> DataFrame:
        name = self._partitioning.name
        value = self._partitioning.value
        df = self._read(commit, segments)
        if not self._sort_keys:
            return self._reduce(df)
        # A key can appear once per segment, so scale ranges with segments, up to one per file.
        per_segment = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        n_ranges = min(
            per_segment * max(map(len, segments.values())), len(df.inputFiles())
        )
        ranged_df = df.withColumn(name, value).repartitionByRange(
            n_ranges, name, *self._sort_keys
        )
        return self._reduce(ranged_df).drop(name)

    def _write(
        self, commit: Commit, df: DataFrame, replaced: PartitionSegments
    ) -> None:
        name = self._partitioning.name
        if commit.note.setdefault("partitioning", name) != name:
            raise ValueError(
                f"{commit.root} is partitioned by {commit.note['partitioning']}"
            )
        reduced_df = self._reduce_and_place(df)
        reduced_df.write.partitionBy(name).parquet(commit.path)
        segments = commit.note.setdefault("pieces", {})
        for partition in Location(self._spark, commit.path).names():
            if partition.startswith(f"{name}="):
                superseded = replaced.get(partition, [])
                new_level = max((level + 1 for _, level in superseded), default=0)
                retained = [
                    seg for seg in segments.get(partition, []) if seg not in superseded
                ]
                segments[partition] = [*retained, [commit.folder, new_level]]
        commit.note["schema"] = reduced_df.drop(name).schema.jsonValue()

    def _read(self, commit: Commit, segments: PartitionSegments) -> DataFrame:
        paths = [
            f"{commit.root}/{folder}/{name}"
            for name in segments
            for folder, _ in segments[name]
        ]
        schema = StructType.fromJson(commit.note["schema"])
        return self._spark.read.schema(schema).parquet(*paths)


def _fragmented_partitions(segments: PartitionSegments) -> PartitionSegments:
    return {name: segs for name, segs in segments.items() if len(segs) > 1}
