"""Sources and sinks: raw feeds, fixed-width newswire, nested actions."""
