"""Sources and sinks: table readers, message codecs and lake writers."""
