"""Column expressions: tax-id cleaning, calendar periods, durations and business rules."""
