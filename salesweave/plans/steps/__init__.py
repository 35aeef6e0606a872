"""Individual pipeline steps run on full tables, for tracing a value to the rule behind it."""
