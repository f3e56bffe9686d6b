"""Output sinks: atomic table writes and exports."""
