"""Sources and sinks: the extract and reference tables, path tables, landing and JDBC."""
