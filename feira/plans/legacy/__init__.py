"""Legacy definitions of the reports, marts and exports, with their known defects preserved.

Use them to reproduce and reconcile previously published figures. Each docstring describes how its
result differs from the current definition. New code should not depend on them.
"""
