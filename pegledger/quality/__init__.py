"""Data quality checks, quarantines and audits for data the reports drop, miss or double-count."""
