"""Sources and sinks: delivered CSV folders, typed table loads and stored
tables."""
