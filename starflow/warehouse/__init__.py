"""Load raw feed rows into a star schema: ticket staging, dimensions, facts and orchestration."""
