"""End-to-end batch jobs: each reads its inputs, composes operators and writes its outputs."""
