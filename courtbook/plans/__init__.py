"""Multi-step pipelines built from sources and operators."""
