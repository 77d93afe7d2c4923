"""Avro schema parsing, conversion to table schemas, and jobs over schema collections."""
