"""Readers and writers for input tables, zones, exports, catalog tables and tables that support upserts."""
