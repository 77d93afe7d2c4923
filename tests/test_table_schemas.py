import json

import pytest
from hypothesis import strategies as st

from sluiceway.schemas.avro_schema import SchemaError
from sluiceway.schemas.table_schema import TableSchema


@pytest.mark.parametrize(
    "schema",
    [
        "",
        '"string"',
        {"type": "record", "name": "NoFields"},
    ],
)
def test_rejects_invalid_avro_schemas(schema):
    with pytest.raises(SchemaError):
        TableSchema.from_avro(schema)


SCHEMA_WORDS = st.sampled_from(
    "record array map enum fixed null int bytes decimal A myRecord".split()
)
SCHEMA_KEYS = st.sampled_from(
    "type name fields items values symbols size logicalType precision doc".split()
)
FUZZED_SCHEMAS = st.recursive(
    SCHEMA_WORDS | st.none() | st.integers(-1, 3),
    lambda children: st.lists(children) | st.dictionaries(SCHEMA_KEYS, children),
)
