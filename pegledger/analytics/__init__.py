"""Analyses built on the raw tables and the core reports: transfers, balances, markets, users."""
