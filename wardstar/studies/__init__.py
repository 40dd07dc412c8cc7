"""Analyses beyond the standard reports: adjusted comparisons, distributions and peer groups.

Unlike the reports, they return unrounded values.
"""
