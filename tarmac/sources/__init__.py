"""Sources and sinks: stored polls, the message topic, the JSON lake and published tables."""
