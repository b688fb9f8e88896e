"""Batch jobs. Each takes input and output paths, overwrites its outputs, and is safe to rerun after an interruption."""
