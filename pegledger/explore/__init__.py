"""Exploratory queries on the raw tables. Each demonstrates one operation used in the reports."""
