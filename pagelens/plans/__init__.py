"""End-to-end jobs that read sources, run operators and write every stage."""
