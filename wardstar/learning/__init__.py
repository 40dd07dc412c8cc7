"""Reusable models for mortality, discharge destination, length of stay and cost.

Each model holds out the latest year from training for out-of-time evaluation.
"""
