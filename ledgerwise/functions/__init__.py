"""Column expressions shared by the jobs: labels, amounts, dates, text and tickers."""
