"""Chart data ingestion: parsing exports, validating values, and merging release dates and incoming batches."""
