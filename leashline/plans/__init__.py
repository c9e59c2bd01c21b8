"""Multi-step pipelines that read from an input directory and persist their outputs."""
