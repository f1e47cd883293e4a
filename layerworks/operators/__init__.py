"""DataFrame -> DataFrame building blocks: lineage, cleaning, marts, quality, maintenance."""
