"""Sources and sinks: the landing feed and the month-partitioned catalog tables."""
