"""Column expressions: zone-independent dates, exact decimal arithmetic, name and text rules."""
