"""Order data sources: endpoints, JSON documents, the staging directory and Parquet datasets."""
