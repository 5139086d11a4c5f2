"""Load, profile and write CSV exports."""
