"""Column expressions shared by the operators: exact money arithmetic and
parsing of delivered text fields."""
