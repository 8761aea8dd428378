"""Sources and sinks: staged tables, workbooks, relational databases, catalog tables."""
