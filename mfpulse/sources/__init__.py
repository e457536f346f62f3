"""Raw table scans, NAV service payloads and sinks."""
