"""Reports on downtime, reliability, causes, log contents and log collection."""
