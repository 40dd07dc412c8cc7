"""Multi-step pipelines for full loads, incremental loads, corrections and warehouse reporting."""
