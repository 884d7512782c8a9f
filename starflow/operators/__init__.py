"""DataFrame operators that stay distributed under heavy key skew.

They are domain-agnostic. Columns are passed by name and expressions as SQL strings.
"""
