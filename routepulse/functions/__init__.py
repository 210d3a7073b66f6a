"""Column expressions: the bronze typing rules, calendar helpers and exact means."""
