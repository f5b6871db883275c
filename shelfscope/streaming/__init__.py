"""Structured Streaming jobs: each reads a folder of arriving files with a declared schema,
keeps its state in the checkpoint, and writes idempotent per-batch updates."""
