"""Table operators: filters, relational helpers, keyed loads and exports."""
