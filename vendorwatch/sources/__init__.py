"""Sources and sinks: explicit-schema table reads, workbook rows, JDBC, and table writes."""
