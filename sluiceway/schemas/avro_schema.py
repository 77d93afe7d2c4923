"""Parse an Avro schema into a tree of types.

Spark's own view of an Avro schema drops docs, time annotations and the difference between required
and optional fields, all of which a table schema needs.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Generator
from dataclasses import dataclass, field

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")
NAMED_KINDS = ("record", "enum", "fixed")

# Maps each supported logical type to its required base type.
_LOGICAL_BASE_TYPES = {
    "date": "int",
    "time-micros": "long",
    "timestamp-millis": "long",
    "timestamp-micros": "long",
    "local-timestamp-millis": "long",
    "local-timestamp-micros": "long",
    "decimal": "bytes",
}
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class SchemaError(ValueError):
    """Raised when a schema is invalid or cannot be converted to a table schema."""


@dataclass(eq=False)
class AvroType:
    """An Avro type. The extra kind ``undefined`` marks a missing or invalid definition."""

    kind: str
    name: str | None = None
    logical: str | None = None
    precision: int | None = None
    scale: int | None = None
    size: int | None = None
    symbols: list[str] = field(default_factory=list)
    fields: list[AvroField] = field(default_factory=list)
    items: AvroType | None = None
    branches: list[AvroType] = field(default_factory=list)

    @property
    def members(self) -> list[AvroType]:
        """The non-null branches of a union."""
        return [branch for branch in self.branches if branch.kind != "null"]

    @property
    def chosen(self) -> AvroType:
        """The type stored in a table: a union's first non-null branch, or the type itself."""
        current = self
        while current.kind == "union":
            current = current.members[0] if current.members else AvroType("null")
        return current

    @property
    def element(self) -> AvroType:
        """The innermost element type, after unwrapping all unions and arrays."""
        current = self.chosen
        while current.kind == "array":
            current = current.items.chosen
        return current


@dataclass(eq=False)
class AvroField:
    name: str
    type: AvroType
    doc: str | None = None
    default: object = None


# A parser coroutine that yields (child node, namespace) pairs and receives their parsed types.
_ParseStep = Generator[tuple[object, str], AvroType, AvroType]


class AvroSchema:
    """A best-effort parse of an Avro schema, with no limit on nesting depth.

    Attributes:
        root: the top-level type.
        flaws: validation errors that would remain even if all references were resolved.
        references: the referenced type names, as written.
        lacking: placeholders for referenced but undefined types, keyed by full name.
        recursive: whether any record contains itself.
        depth: the maximum nesting depth of its types.
    """

    def __init__(self, text: str | bytes):
        self.flaws: list[str] = []
        self.references: set[str] = set()
        self.lacking: dict[str, AvroType] = {}
        self.recursive = False
        self.depth = 0
        self._defined: dict[str, AvroType] = {}
        self._open_records: set[str] = set()
        try:
            self.root = self._read(_load_json(text))
        except ValueError as error:
            self.root = self._invalid(f"not valid JSON: {error}")

    @property
    def faults(self) -> list[str]:
        """All validation errors; empty if the schema is valid and self-contained."""
        return [
            *(f"type {name!r} is not defined" for name in self.lacking),
            *self.flaws,
        ]

    def _read(self, root: object) -> AvroType:
        stack, parsed_type = [self._type(root, "")], None
        while stack:
            try:
                node, namespace = stack[-1].send(parsed_type)
            except StopIteration as stop:
                stack.pop()
                parsed_type = stop.value
            else:
                parsed_type = AvroType(node) if node in PRIMITIVES else None
                if parsed_type is None:
                    stack.append(self._type(node, namespace))
                    self.depth = max(self.depth, len(stack))
        return parsed_type

    def _type(self, node: object, namespace: str) -> _ParseStep:
        if isinstance(node, list):
            return (yield from self._union(node, namespace))
        node = node if isinstance(node, dict) else {"type": node}
        kind = _get_string_attribute(node, "type", None)
        if kind is None:
            return self._invalid("a type is missing")
        if kind in PRIMITIVES:
            return _parse_primitive(kind, node)
        if kind in NAMED_KINDS:
            return (yield from self._definition(kind, node, namespace))
        if kind in ("array", "map"):
            items = yield node.get("items" if kind == "array" else "values"), namespace
            return AvroType(kind, items=items)
        return self._reference(kind, namespace)

    def _union(self, nodes: list, namespace: str) -> _ParseStep:
        branches = []
        for node in nodes:
            branches.append((yield node, namespace))
        distinct = {
            branch.name or branch.kind for branch in branches if branch.kind != "union"
        }
        if len(distinct) < len(branches):
            self.flaws.append("a union repeats a type or holds another union")
        return AvroType("union", branches=branches)

    def _reference(self, name: str, namespace: str) -> AvroType:
        self.references.add(name)
        full_name = _full_name(name, namespace)
        if full_name not in self._defined:
            return self.lacking.setdefault(full_name, AvroType("undefined", full_name))
        self.recursive |= full_name in self._open_records
        return self._defined[full_name]

    def _definition(self, kind: str, node: dict, namespace: str) -> _ParseStep:
        name = _full_name(
            _get_string_attribute(node, "name", ""),
            _get_string_attribute(node, "namespace", namespace),
        )
        if name in self._defined or not all(map(_NAME.fullmatch, name.split("."))):
            self.flaws.append(f"type name {name!r} is malformed or defined twice")
        if self.lacking.pop(name, None):
            self.flaws.append(f"type {name!r} is not defined before its use")
        named_type = self._defined[name] = AvroType(kind, name)
        if kind == "record" and isinstance(node.get("fields"), list):
            self._open_records.add(name)
            named_type.fields = yield from self._fields(
                node["fields"], name.rpartition(".")[0]
            )
            self._open_records.discard(name)
        elif kind == "enum" and _are_valid_symbols(node.get("symbols")):
            named_type.symbols = node["symbols"]
        elif kind == "fixed" and type(node.get("size")) is int and node["size"] >= 0:
            named_type.size = node["size"]
        else:
            self.flaws.append(f"{kind} {name!r} is incomplete")
            named_type.kind = "undefined" if kind == "record" else kind
        return named_type

    def _fields(
        self, nodes: list, namespace: str
    ) -> Generator[tuple, AvroType, list[AvroField]]:
        fields: dict[str, AvroField] = {}
        for node in nodes:
            node = node if isinstance(node, dict) else {}
            name = _get_string_attribute(node, "name", "")
            if name in fields or not _NAME.fullmatch(name):
                self.flaws.append(f"field name {name!r} is malformed or used twice")
            field_type = yield node.get("type"), namespace
            doc = _get_string_attribute(node, "doc", None)
            fields.setdefault(
                name, AvroField(name, field_type, doc, node.get("default"))
            )
        return list(fields.values())

    def _invalid(self, message: str) -> AvroType:
        self.flaws.append(message)
        return AvroType("undefined")


def _load_json(text: str | bytes) -> object:
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except RecursionError:
        text = text if isinstance(text, str) else text.decode()
    # The C scanner has a fixed depth limit. Fall back to the Python one, whose limit is adjustable.
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * len(text))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _are_valid_symbols(symbols: object) -> bool:
    if not isinstance(symbols, list):
        return False
    names = {
        symbol
        for symbol in symbols
        if isinstance(symbol, str) and _NAME.fullmatch(symbol)
    }
    return len(names) == len(symbols)


def _parse_primitive(kind: str, node: dict) -> AvroType:
    """Parse a primitive type, ignoring an invalid logical type as the Avro spec requires."""
    logical = _get_string_attribute(node, "logicalType", None)
    if _LOGICAL_BASE_TYPES.get(logical) != kind:
        return AvroType(kind)
    if logical != "decimal":
        return AvroType(kind, logical=logical)
    precision = node.get("precision")
    scale = node.get("scale", 0)
    if (
        type(precision) is int
        and type(scale) is int
        and precision > 0
        and 0 <= scale <= precision
    ):
        return AvroType(kind, logical=logical, precision=precision, scale=scale)
    return AvroType(kind)


def _get_string_attribute(node: dict, key: str, default: str | None) -> str | None:
    """Return a string attribute, replacing lone surrogates (valid in JSON but not in UTF-8)."""
    value = node.get(key)
    if not isinstance(value, str):
        return default
    return value if value.isascii() else value.encode(errors="replace").decode()


def _full_name(name: str, namespace: str) -> str:
    return name if "." in name or not namespace else f"{namespace}.{name}"


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not a JSON value")
