"""Sources and sinks: the stored tables, report lines, CSV and workbook files, JDBC tables."""
