"""Jobs over a schema registry: ``schema_id``, ``subject``, ``revision`` and ``schema_text``.

Duplicate revisions of a subject are resolved by keeping the highest ``schema_id``.
"""

from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    lit,
    map_from_entries,
    map_keys,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from sluiceway.operators.chains import find_shortest_paths
from sluiceway.operators.groups import Sequences, get_max_row_per_key
from sluiceway.operators.lookup import Lookup
from sluiceway.operators.user_functions import flat_map
from sluiceway.schemas.avro_schema import AvroSchema, SchemaError
from sluiceway.schemas.table_schema import NULLABLE, REQUIRED, TableSchema, walk_fields
from sluiceway.workspace import Workspace


def diff_table_schemas(registry: DataFrame) -> DataFrame:
    """Return the table fields whose type or mode differs from the subject's previous revision.

    ``old_form`` and ``new_form`` are formatted as ``TYPE MODE``, or null where the field is absent.
    Revisions that fail to convert are skipped.
    """
    converted = Workspace(registry.sparkSession).keep(
        flat_map(
            registry,
            _extract_field_signatures,
            "forms array<string>",
            inputs=["schema_text"],
            keep=["subject", "revision", "schema_id"],
        )
    )
    revisions = get_max_row_per_key(converted, ["subject", "revision"], ["schema_id"])
    revision_pairs = Sequences(["subject"], ["revision"], col("revision")).previous(
        revisions, "old", struct("revision", "forms")
    )

    def diff_signatures(left: str, right: str) -> Column:
        entries = transform(array_except(left, right), lambda sig: split(sig, " ", 2))
        return map_from_entries(
            transform(entries, lambda entry: struct(entry[0], entry[1]))
        )

    changes = revision_pairs.where(col("old").isNotNull()).withColumns(
        {
            "gone": diff_signatures("old.forms", "forms"),
            "come": diff_signatures("forms", "old.forms"),
        }
    )
    paths = array_union(map_keys("gone"), map_keys("come"))
    return changes.withColumn("field_path", explode(paths)).select(
        "subject",
        "revision",
        "field_path",
        col("old.revision").alias("old_revision"),
        try_element_at("gone", "field_path").alias("old_form"),
        try_element_at("come", "field_path").alias("new_form"),
    )


def check_append_compatibility(registry: DataFrame) -> DataFrame:
    """Check each revision that changes the table schema for compatibility with the existing table.

    Adding a non-required field or relaxing a required one is compatible. New rows may also omit a
    non-required field or always populate a nullable one. Any other change is breaking.
    """
    old, new = col("old_form"), col("new_form")
    is_safe_add_or_drop = (old.isNull() | new.isNull()) & ~coalesce(old, new).endswith(
        REQUIRED
    )
    relaxed = (replace(sig, lit(REQUIRED), lit(NULLABLE)) for sig in (old, new))
    is_breaking = ~(is_safe_add_or_drop | equal_null(*relaxed))
    # When a whole record is added or dropped, don't count its nested fields as separate changes.
    path = col("field_path")
    is_record = (sig.startswith("RECORD").eqNullSafe(True) for sig in (old, new))
    added_or_dropped_records = collect_set(when(~equal_null(*is_record), path))
    revision_window = Window.partitionBy("subject", "revision")
    return (
        diff_table_schemas(registry)
        .withColumn("whole_records", added_or_dropped_records.over(revision_window))
        .where(~array_contains("whole_records", regexp_extract(path, r"(.*)\.", 1)))
        .groupBy("subject", "revision", "old_revision")
        .agg(
            count("*").alias("n_changes"),
            count_if(is_breaking).alias("n_breaking"),
            F.min(when(is_breaking, path)).alias("first_breaking_path"),
        )
    )


def find_subject_dependencies(registry: DataFrame) -> DataFrame:
    """Return the direct and transitive subject dependencies of each subject's latest revision.

    ``n_steps`` is the shortest path length; ``in_cycle`` marks circular dependencies.
    """
    latest = get_max_row_per_key(registry, ["subject"], ["revision", "schema_id"])
    references = flat_map(
        latest,
        _extract_references,
        "target string",
        inputs=["schema_text"],
        keep=["subject"],
    )
    subjects = Workspace(registry.sparkSession).keep(
        registry.select(col("subject").alias("target")).distinct()
    )
    edges = Lookup(subjects, "target").matches(references, col("target"))
    paths = find_shortest_paths(edges.select(col("subject").alias("source"), "target"))
    reverse_paths = paths.select("target", "source", lit(True)).toDF(
        "source", "target", "leads_back"
    )
    return paths.join(reverse_paths, ["source", "target"], "left").select(
        col("source").alias("subject"),
        col("target").alias("needed_subject"),
        "n_steps",
        col("leads_back").isNotNull().alias("in_cycle"),
    )


def _extract_field_signatures(text: str) -> Iterator[tuple]:
    with suppress(SchemaError):
        fields = walk_fields(TableSchema.from_avro(text).fields)
        yield ([f"{field.path} {field.form}" for field in fields],)


def _extract_references(text: str) -> Iterator[tuple]:
    return ((name,) for name in sorted(AvroSchema(text).references))
