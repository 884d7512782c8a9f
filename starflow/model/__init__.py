"""Definitions of the two feeds and the star schema, from which jobs derive their query plans."""
