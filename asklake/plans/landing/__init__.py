"""Raw data ingestion: loads collector files into the tables that all jobs read."""
