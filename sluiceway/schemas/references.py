"""Conversion of registry schemas that reference record types defined by other subjects."""

from collections.abc import Iterator, Mapping
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    size,
)

from sluiceway.operators.chains import find_shortest_paths
from sluiceway.operators.groups import get_max_row_per_key
from sluiceway.operators.lookup import Lookup
from sluiceway.operators.user_functions import flat_map
from sluiceway.schemas.avro_schema import AvroSchema, SchemaError
from sluiceway.schemas.table_schema import TableSchema
from sluiceway.workspace import Workspace

_RESULT_SCHEMA = "converted boolean, layout string, error string"
# A layout expands a record at every reference, so it can be far larger than its source schemas.
_LAYOUTS_PER_BATCH = 64


def resolve_layouts(registry: DataFrame) -> DataFrame:
    """Return each row's ``schema_id``, a ``converted`` flag, and its ``layout`` or ``error``.

    An undefined type resolves, transitively, to the latest revision of the subject with that full
    name. Nested definitions stay local to their schema. A missing, invalid or cyclic definition
    fails only the schemas that depend on it. Self-contained schemas are converted in the first
    pass; each remaining schema is joined with only the definitions it needs.
    """
    workspace = Workspace(registry.sparkSession)
    parsed = workspace.keep(
        flat_map(
            registry,
            _convert_without_references,
            f"{_RESULT_SCHEMA}, lacking array<string>",
            inputs=["schema_text"],
            keep=["schema_id", "subject", "revision", "schema_text"],
            rows_per_batch=_LAYOUTS_PER_BATCH,
        ).withColumn("row", monotonically_increasing_id())
    )
    candidates = parsed.select(
        "subject", "revision", "schema_id", "schema_text", "lacking"
    )
    latest = workspace.keep(
        get_max_row_per_key(candidates, ["subject"], ["revision", "schema_id"])
    )
    edges = latest.select("subject", explode("lacking")).toDF("source", "target")
    transitive_refs = (
        find_shortest_paths(edges)
        .groupBy("source")
        .agg(collect_list("target").alias("further"))
    )

    unresolved = parsed.where(size("lacking") > 0)
    direct_refs = unresolved.select("row", explode("lacking").alias("name"))
    all_ref_names = array_append(coalesce("further", array()), col("name"))
    required_refs = (
        Lookup(workspace.keep(transitive_refs), "source")
        .enrich(direct_refs, col("name"))
        .select("row", explode(all_ref_names).alias("name"))
        .distinct()
    )
    definitions_by_row = (
        Lookup(latest.select("subject", "schema_text"), "subject")
        .matches(required_refs, col("name"))
        .groupBy("row")
        .agg(collect_list(array("name", "schema_text")).alias("definitions"))
    )
    resolved = flat_map(
        unresolved.join(definitions_by_row, "row", "left"),
        lambda text, definitions: [
            _try_resolve_layout(AvroSchema(text), dict(definitions or ()))
        ],
        _RESULT_SCHEMA,
        inputs=["schema_text", "definitions"],
        keep=["schema_id"],
        rows_per_batch=_LAYOUTS_PER_BATCH,
    )
    return resolved.union(parsed.where(size("lacking") == 0).select(resolved.columns))


def _convert_without_references(text: str) -> Iterator[tuple]:
    schema = AvroSchema(text)
    unresolved_names = [] if schema.flaws else sorted(schema.lacking)
    yield *_try_resolve_layout(schema, {}), unresolved_names


def _try_resolve_layout(schema: AvroSchema, definitions: Mapping[str, str]) -> tuple:
    try:
        _resolve_placeholders(schema, definitions)
        return True, TableSchema.from_parsed(schema, "").layout(), None
    except SchemaError as error:
        return False, None, str(error)


def _resolve_placeholders(schema: AvroSchema, definitions: Mapping[str, str]) -> None:
    """Resolve each placeholder to its record in place, including those in dependencies."""
    dependencies: dict[str, AvroSchema] = {}
    pending = list(schema.lacking)
    while pending:
        if (name := pending.pop()) in dependencies:
            continue
        if name not in definitions:
            raise SchemaError(f"no subject defines the type {name!r}")
        dep = dependencies[name] = AvroSchema(definitions[name])
        if dep.flaws or dep.recursive or dep.root.kind != "record":
            raise SchemaError(
                f"subject {name!r} is not a valid record, or contains itself"
            )
        pending += dep.lacking
    try:
        TopologicalSorter(
            {name: dep.lacking for name, dep in dependencies.items()}
        ).prepare()
    except CycleError as cycle:
        raise SchemaError(
            f"subject {cycle.args[1][0]!r} contains itself through others"
        ) from None
    for referrer in (schema, *dependencies.values()):
        while referrer.lacking:
            name, placeholder = referrer.lacking.popitem()
            placeholder.kind, placeholder.fields = (
                "record",
                dependencies[name].root.fields,
            )
