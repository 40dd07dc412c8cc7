"""The dimensional model: encounter eligibility rules, the five dimensions and the fact table."""
