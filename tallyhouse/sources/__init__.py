"""Reading tables, publishing results and optimizing data layout for lookups."""
