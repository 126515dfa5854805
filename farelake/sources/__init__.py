"""Landing CSV readers (batch and stream) and table/state sinks."""
