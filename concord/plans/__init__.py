"""End-to-end reconciliation jobs built from the operators."""
