"""Reading the payroll source tables, the stored settings, and writing results."""
