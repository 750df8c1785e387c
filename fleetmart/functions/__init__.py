"""Column expressions: calendar keys, exact durations and the airline's business rules."""
