"""Column expressions shared by the jobs: times, text normalisation, hashes, schemas."""
