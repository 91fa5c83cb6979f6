"""Sources and sinks: the bucket of capture files and the layered flow lake."""
