"""Readers and writers for CSV exports, warehouse tables and versioned output tables."""
