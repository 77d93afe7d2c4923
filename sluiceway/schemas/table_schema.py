"""Derive a table schema from an Avro record schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from sluiceway.schemas.avro_schema import AvroSchema, AvroType, SchemaError

REQUIRED = "REQUIRED"
NULLABLE = "NULLABLE"
REPEATED = "REPEATED"

# Maps Avro types and logical types to table types. Enum, map, fixed and null are unsupported.
TABLE_TYPES = {
    "record": "RECORD",
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "long": "INTEGER",
    "float": "FLOAT",
    "double": "FLOAT",
    "bytes": "BYTES",
    "string": "STRING",
    "date": "DATE",
    "time-micros": "TIME",
    "timestamp-millis": "TIMESTAMP",
    "timestamp-micros": "TIMESTAMP",
    "local-timestamp-millis": "INTEGER",
    "local-timestamp-micros": "INTEGER",
    "decimal": "NUMERIC",
}


@dataclass(slots=True)
class TableField:
    """A table field. If ``type`` is None, ``unsupported`` gives the reason."""

    path: str
    name: str
    position: int
    type: str | None
    mode: str
    description: str | None
    declared: AvroType
    fields: list[TableField]
    unsupported: str | None

    @property
    def form(self) -> str:
        return f"{self.type} {self.mode}"


@dataclass(frozen=True)
class TableSchema:
    """The fields of a table, together with the Avro schema that they were derived from."""

    avro_json: str
    record: AvroType
    fields: list[TableField]

    @staticmethod
    def from_avro(avro_schema: str | dict) -> TableSchema:
        """Derive a table schema, raising ``SchemaError`` if the input is invalid or unsupported."""
        text = avro_schema if isinstance(avro_schema, str) else json.dumps(avro_schema)
        return TableSchema.from_parsed(AvroSchema(text), text)

    @staticmethod
    def from_parsed(schema: AvroSchema, text: str) -> TableSchema:
        fields = table_fields(schema.root)
        for field in walk_fields(fields):
            if field.unsupported:
                raise SchemaError(
                    f"field {field.path!r} is unsupported: {field.unsupported}"
                )
        if schema.faults:
            raise SchemaError(schema.faults[0])
        if schema.root.kind != "record" or schema.recursive:
            raise SchemaError(
                "only a record that does not contain itself can become a table"
            )
        return TableSchema(text, schema.root, fields)

    def layout(self) -> str:
        """Return each field's ``PATH TYPE MODE``. Schemas with equal layouts can share a table."""
        return ",".join(
            f"{field.path} {field.form}" for field in walk_fields(self.fields)
        )

    def to_json(self) -> str:
        """Serialize to the JSON array of fields that warehouse tools accept as a table schema."""
        parts = []
        stack = ["]", *_reverse_with_commas(self.fields), "["]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
                continue
            has_description = item.description is not None
            parts.append(
                f'{{"description":{_encode_json(item.description)},'
                if has_description
                else "{"
            )
            stack.append(
                f'"mode":"{item.mode}","name":"{item.name}","type":"{item.type}"}}'
            )
            if item.type == "RECORD":
                stack += ["],", *_reverse_with_commas(item.fields), '"fields":[']
        return "".join(parts)


def table_fields(record: AvroType) -> list[TableField]:
    """Return a record's table fields. Unsupported fields are included but not traversed."""
    root_fields: list[TableField] = []
    record_stack = {record: (enumerate(record.fields, 1), "", root_fields)}
    while record_stack:
        remaining, prefix, converted = next(reversed(record_stack.values()))
        for position, field in remaining:
            path = prefix + field.name
            element = field.type.element
            kind = (
                "recursive"
                if element in record_stack
                else element.logical or element.kind
            )
            converted.append(
                TableField(
                    path=path,
                    name=field.name,
                    position=position,
                    type=TABLE_TYPES.get(kind),
                    mode=get_field_mode(field.type),
                    description=field.doc,
                    declared=field.type,
                    fields=[],
                    unsupported=None if kind in TABLE_TYPES else kind,
                )
            )
            if kind == "record":
                record_stack[element] = (
                    enumerate(element.fields, 1),
                    f"{path}.",
                    converted[-1].fields,
                )
                break
        else:
            record_stack.popitem()
    return root_fields


def walk_fields(fields: Iterable[TableField]) -> Iterator[TableField]:
    """Yield all fields depth-first, each record before its nested fields."""
    stack = list(fields)[::-1]
    while stack:
        field = stack.pop()
        yield field
        stack += reversed(field.fields)


def get_field_mode(declared: AvroType) -> str:
    if declared.chosen.kind == "array":
        return REPEATED
    return NULLABLE if declared.kind == "union" else REQUIRED


def _reverse_with_commas(fields: list[TableField]) -> list[TableField | str]:
    """Return the fields in reverse order, separated by commas."""
    return [item for field in reversed(fields) for item in (",", field)][1:]


_encode_json = json.JSONEncoder(ensure_ascii=False).encode
