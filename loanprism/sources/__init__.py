"""Readers and writers: Parquet tables, applicant text files and relational databases."""
