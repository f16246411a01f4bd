"""Batch jobs that write data. Each takes its folders as arguments and is safe to rerun after an interruption."""
