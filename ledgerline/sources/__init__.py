"""Sources and sinks: stored tables, message topics, relational reads,
staging folders and the table catalog."""
