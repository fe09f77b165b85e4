"""Column expressions shared by the operators: estimates, rules, time filters, labels."""
