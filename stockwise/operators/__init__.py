"""``DataFrame -> DataFrame`` transforms: ingestion, quality, ABC, demand, replenishment."""
