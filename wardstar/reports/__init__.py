"""The fifteen standard reports, in five groups. Each is computed from encounter totals.

`min_cases` is the minimum encounter count per group, inclusive. Grouping is by label, so facilities
with the same name are combined. Top-N reports break ties by label.
"""
