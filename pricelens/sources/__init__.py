"""Sources and sinks: the raw snapshot reader and the versioned warehouse store."""
