"""Generic relational operators used by the reconciliation plans.

None of them knows about hospitals: keys, codes and labels are parameters.
"""
