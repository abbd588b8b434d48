"""Sources and sinks: raw log lines in, typed tables and routed outputs out."""
