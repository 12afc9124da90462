"""Machine learning models trained on the extracts and workbooks."""
