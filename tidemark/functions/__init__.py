"""Column-expression builders: text, dates, types and user-rule predicates."""
