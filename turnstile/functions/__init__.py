"""Column expressions shared by the reports: dates, money and text."""
