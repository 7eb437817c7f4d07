"""Sinks: versioned layer tables, the control log and file landing."""
