"""Column expressions: the log layout, number cleaning, identities, funnel and tag rules."""
