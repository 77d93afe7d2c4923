"""Caching helpers for reusing a DataFrame across pipeline branches."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

DEFAULT_STORAGE_LEVEL = "MEMORY_AND_DISK"


def parse_storage_level(name: str) -> StorageLevel:
    """Parse a JVM storage level name, ignoring ``_SER`` since PySpark's levels are serialized."""
    level = getattr(StorageLevel, name.replace("_SER", ""), None)
    if not isinstance(level, StorageLevel):
        raise ValueError(f"unknown storage level {name!r}")
    return level


@contextmanager
def shared(
    rows: DataFrame, *, cache: bool = True, storage_level: str = DEFAULT_STORAGE_LEVEL
) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. With ``cache=False``, each action recomputes them.

    Lineage is preserved, so partitions cached on a lost executor are recomputed.
    """
    level = parse_storage_level(storage_level)
    if not cache or rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row with a no-op write, for branches that run only for their side effects."""
    rows.write.format("noop").mode("append").save()


def fan_out(
    rows: DataFrame,
    branches: Mapping[str, Callable[[DataFrame], object]],
    *,
    cache: bool = True,
    storage_level: str = DEFAULT_STORAGE_LEVEL,
) -> dict[str, object]:
    """Run each named branch on the same input. Each branch must trigger its own action."""
    with shared(rows, cache=cache, storage_level=storage_level) as shared_df:
        return {name: branch(shared_df) for name, branch in branches.items()}
