"""Jobs composed of operators: validation, cleaning to silver, gold rules, end to end."""
