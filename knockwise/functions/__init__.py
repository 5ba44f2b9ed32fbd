"""Column expressions shared by the reports: labels, recodes, dates and text."""
