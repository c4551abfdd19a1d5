"""Batch jobs. Each job reads its input paths, composes operators and writes tables to an output directory."""
