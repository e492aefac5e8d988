"""Data sources and sinks: tables, input files and topics."""
