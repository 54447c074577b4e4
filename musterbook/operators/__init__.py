"""Generic DataFrame operators, parameterized by column name and independent of the audit logic."""
