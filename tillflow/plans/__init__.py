"""Batch jobs. Each one reads its inputs, writes to a data lake and is safe to rerun."""
