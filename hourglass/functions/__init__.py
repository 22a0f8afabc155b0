"""Column-level functions: text folding, tokens, years, log targets, seeded draws."""
