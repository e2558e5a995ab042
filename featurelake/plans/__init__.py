"""The lending feature store built from the generic operators: cleaning,
assembly, features, stored layers, reports and named queries."""
