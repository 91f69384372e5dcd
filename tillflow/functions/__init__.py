"""Column expressions: scalar business rules and cleansing transforms."""
