"""Models of address and user behaviour, trained with Spark MLlib on the full dataset."""
