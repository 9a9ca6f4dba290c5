"""Inputs and outputs: export tables, the file manifest, workbooks, CSV and report sinks."""
