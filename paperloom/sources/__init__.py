"""Data sources and sinks: input tables, and the warehouse's tables and topics."""
