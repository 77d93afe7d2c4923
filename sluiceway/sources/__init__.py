"""Sources and sinks: literal values, Avro and text files, and tables."""
