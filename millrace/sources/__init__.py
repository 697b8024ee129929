"""Sources and sinks: the topics and tables that hold messages, readings and results."""
