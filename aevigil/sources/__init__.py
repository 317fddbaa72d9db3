"""Sources and sinks: tables, landed CSV files, the feed and the summary store."""
