"""Multi-step file-to-file pipelines: generate, load, analyze, chart, or run end to end."""
