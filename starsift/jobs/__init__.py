"""Batch entry points. Each job reads its inputs from paths, validates them, writes its outputs and logs a summary.

All jobs are safe to rerun after a failure: outputs are fully overwritten, and warehouse loads skip existing rows.
"""
