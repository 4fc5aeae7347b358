"""Sources and sinks: the raw and typed log, dictionaries, side tables and report writers."""
